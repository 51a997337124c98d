"""Column expressions implementing the warehouse's rules for dates, money, text and coordinates."""
