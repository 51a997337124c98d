"""Prune a page to its main content using node statistics from the site style tree."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from starloom.llm.html_outline import (
    ARTICLE,
    BOILERPLATE,
    HEADLINE,
    MAIN,
    PLAIN,
    TEXT,
    OutlineEntry,
)

# Weight of content in a subtree's importance score. The remainder comes from presentation.
CONTENT_SHARE = 0.9
# Minimum pages with a PLAIN node before it can be pruned, since two articles may share a paragraph by chance.
PLAIN_EVIDENCE = 5
# Subtrees above this link density are treated as navigation, even if they differ on every page.
MAX_LINK_DENSITY = 0.75


class NodeStats(NamedTuple):
    """A node's page count within its site, and scores in [0, 1] for how much its layout and text vary across pages."""

    pages: int
    presentation: float
    content: float


def select_main_text(
    entries: Sequence[OutlineEntry], stats: Mapping[int, NodeStats], threshold: float
) -> str:
    """Return the text of the page's main subtree, pruning descendants below ``threshold`` times its importance.

    If the main subtree is an ``<article>``, neighboring subtrees that meet the same cutoff are also retained.
    """
    page = _Page(entries, stats)
    main = page.main_branch()
    protected = {
        ancestor
        for anchor in (page.headline(main), page.core(main))
        for ancestor in page.path(anchor)
    }
    min_importance = threshold * page.importance(main)
    selected = {
        main,
        *(
            page.content_beside(main, min_importance)
            if entries[main].kind == ARTICLE
            else ()
        ),
    }
    for i in page.below(0):
        if entries[i].parent in selected and (
            i in protected or not page.is_noise(i, min_importance)
        ):
            selected.add(i)
    return " ".join(
        entries[i].text for i in sorted(selected) if entries[i].kind == TEXT
    )


class _Page:
    """A page outline with per-subtree totals. Elements marked as boilerplate are excluded from their parent's totals."""

    def __init__(self, entries: Sequence[OutlineEntry], stats: Mapping[int, NodeStats]):
        self.entries = entries
        self.stats = [stats[entry.node] for entry in entries]
        self.marked: set[int] = set()
        self.size = self._branch_sums([1] * len(entries))
        # Weight non-link text by its uniqueness within the site. The lower bound handles sites that repeat all text.
        weights = [
            (len(e.text) - e.link_chars) * max(node.content, 0.001)
            for e, node in zip(entries, self.stats)
        ]
        self._mark_boilerplate(weights)
        self.weight = self._branch_sums(weights)
        self.chars = self._branch_sums([len(entry.text) for entry in entries])
        self.link_chars = self._branch_sums([entry.link_chars for entry in entries])
        self.novel_chars = self._branch_sums(
            [len(e.text) * node.content for e, node in zip(entries, self.stats)]
        )

    def importance(self, i: int) -> float:
        """Return a subtree's composite importance from its length-weighted content and its root's presentation."""
        content = self.novel_chars[i] / max(self.chars[i], 1)
        return (
            CONTENT_SHARE * content + (1 - CONTENT_SHARE) * self.stats[i].presentation
        )

    def is_noise(self, i: int, min_importance: float) -> bool:
        kind = self.entries[i].kind
        if kind in (TEXT, PLAIN):
            return (
                kind == PLAIN
                and self.stats[i].pages >= PLAIN_EVIDENCE
                and self.importance(i) < min_importance
            )
        return (
            i in self.marked
            or self.importance(i) < min_importance
            or self.link_chars[i] > MAX_LINK_DENSITY * self.chars[i]
        )

    def scope(self) -> int:
        """Return the highest-weight ``<main>`` element, or the page root if there is none."""
        return max(self._of_kind(MAIN, 0), key=self.weight.__getitem__, default=0)

    def content_beside(self, subtree: int, min_importance: float) -> Iterator[int]:
        """Yield the in-scope siblings of a subtree and of its ancestors that meet ``min_importance``."""
        scope = self.scope()
        ancestors = set(self.path(subtree))
        for i in self.below(scope):
            entry = self.entries[i]
            if (
                i in ancestors
                or entry.parent == subtree
                or entry.parent not in ancestors
            ):
                continue
            # Root-level text seen on only one page has no markup or cross-page evidence of being content.
            is_orphan_text = (
                entry.kind == TEXT and entry.parent == 0 and self.stats[i].pages == 1
            )
            is_link_heavy = self.link_chars[i] > MAX_LINK_DENSITY * self.chars[i]
            if (
                self.novel_chars[i] > 0
                and self.importance(i) >= min_importance
                and not (is_orphan_text or is_link_heavy or i in self.marked)
            ):
                yield i

    def main_branch(self) -> int:
        """Return the best ``<article>``, falling back to the smallest subtree containing the headline and body text."""
        scope = self.scope()
        headline = self.headline(scope)
        core = self.core(scope)
        if articles := self._of_kind(ARTICLE, scope):
            headline_ancestors = {
                ancestor
                for i in self.below(scope)
                if self.entries[i].kind == HEADLINE
                for ancestor in self.path(i)
            }
            best = max(
                articles, key=lambda i: (i in headline_ancestors, self.weight[i])
            )
            if (
                best in headline_ancestors
                or headline is None
                or best in self.path(core)
            ):
                return best
        weight_threshold = self.weight[core] / 2 + (
            0 if headline is None else self.weight[headline]
        )
        for subtree in self.path(core if headline is None else headline):
            if subtree == scope or (
                self.weight[subtree] > weight_threshold
                and not self._continues_beside(subtree)
            ):
                return subtree
        return scope

    def headline(self, subtree: int) -> int | None:
        """Return the subtree's most important ``<h1>``. Boilerplate such as a header is searched only in an article."""
        inside_article = self.entries[subtree].kind == ARTICLE
        headlines = self._of_kind(HEADLINE, subtree) or [
            i
            for i in self.below(subtree)
            if inside_article and self.entries[i].kind == HEADLINE
        ]
        candidates = [
            i
            for i in headlines
            if inside_article or self.importance(i) >= self.importance(subtree) / 2
        ]
        return max(candidates, key=self.importance, default=None)

    def core(self, subtree: int) -> int:
        """Return the element whose direct text and plain paragraphs have the highest total weight."""
        container_weights = Counter()
        for i in self._of_kind(TEXT, subtree):
            container = next(
                ancestor
                for ancestor in self.path(i)
                if self.entries[ancestor].kind not in (TEXT, PLAIN, HEADLINE)
            )
            container_weights[container] += self.weight[i]
        return max(
            container_weights, key=container_weights.__getitem__, default=subtree
        )

    def below(self, subtree: int) -> range:
        return range(subtree + 1, subtree + self.size[subtree])

    def path(self, i: int | None) -> Iterator[int]:
        """Yield the indices of an entry and its ancestors, up to the root."""
        while i is not None and i >= 0:
            yield i
            i = self.entries[i].parent

    def _continues_beside(self, subtree: int) -> bool:
        """Return whether the content continues in a sibling that has the same node id or is a plain paragraph."""
        entry = self.entries[subtree]
        siblings = (
            i
            for i in self.below(entry.parent)
            if i != subtree and self.entries[i].parent == entry.parent
        )
        content_siblings = (self.entries[i] for i in siblings if self.weight[i] >= 1)
        return any(
            sibling.node == entry.node or sibling.kind == PLAIN
            for sibling in content_siblings
        )

    def _of_kind(self, kind: int, subtree: int) -> list[int]:
        """Return the subtree's descendants of the given kind, without descending into marked boilerplate."""
        matches, i = [], subtree + 1
        while i < subtree + self.size[subtree]:
            if self.entries[i].kind == kind:
                matches.append(i)
            i += self.size[i] if i in self.marked else 1
        return matches

    def _mark_boilerplate(self, weights: list[float]) -> None:
        """Mark boilerplate elements, except wrappers (such as a form or ``with-sidebar`` element) that contain
        ``<main>``, or a headline and most of the remaining text weight.
        """
        landmarks = [
            i for i, entry in enumerate(self.entries) if entry.kind in (HEADLINE, MAIN)
        ]
        candidates = {
            i for i, entry in enumerate(self.entries) if entry.kind == BOILERPLATE
        }
        self.marked = candidates.difference(*map(self.path, landmarks))
        totals = self._branch_sums(weights)
        self.marked = candidates - {
            ancestor
            for i in landmarks
            for ancestor in self.path(i)
            if self.entries[i].kind == MAIN
            or totals[ancestor] - totals[i] > (totals[0] - totals[i]) / 2
        }

    def _branch_sums(self, values: Sequence[float]) -> list[float]:
        sums = list(values)
        for i in range(len(sums) - 1, 0, -1):
            if i not in self.marked:
                sums[self.entries[i].parent] += sums[i]
        return sums
