"""Sales reports. They apply the star schema's load rules to raw rows, so their figures reconcile with it."""
