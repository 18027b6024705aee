"""Main text of web pages: the best-scoring run of words and tags."""

from __future__ import annotations

import html as html_codec
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import per_batch

#: Pages that mark their article and teach the weights, about.
LEARN_ROWS = 2000

_TOKENS = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_SECTIONS = frozenset("article aside body dialog div fieldset figure footer form header main menu nav ol section table ul".split())
_ASIDE_TAGS = frozenset("aside button dialog fieldset footer form menu nav".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


def _section(tag: str, rest: str) -> str:
    """A section's kind: its tag with the words of its class, id and role."""
    names = sorted({w for m in _NAMES.finditer(rest) for w in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower()) if w})
    return ".".join([tag, *names])


def _is_aside(kind: str, inside: list[str]) -> bool:
    tag, *names = kind.split(".")
    if tag == "header":
        return not any(k.startswith(("article", "main")) for k in inside)
    return tag in _ASIDE_TAGS or not _ASIDE_NAMES.isdisjoint(names)


def page_runs(page: str) -> list[tuple[str, str, str, bool]]:
    """A page as runs ``(kind, what, section, aside)``: text, or a tag, with the section around it."""
    runs: list[tuple[str, str, str, bool]] = []
    open_sections: list[tuple[str, bool]] = []
    at = 0
    section, aside = "page", False
    for token in _TOKENS.finditer(page):
        if token.start() > at:
            runs.append(("text", page[at : token.start()], section, aside))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _SECTIONS:
            if token["close"]:
                for k in range(len(open_sections) - 1, -1, -1):
                    if open_sections[k][0].split(".")[0] == tag:
                        del open_sections[k:]
                        break
            elif not token["rest"].endswith("/"):
                kind = _section(tag, token["rest"])
                open_sections.append((kind, aside or _is_aside(kind, [k for k, _ in open_sections])))
            section, aside = open_sections[-1] if open_sections else ("page", False)
        runs.append(("tag", tag, section, aside))
    if at < len(page):
        runs.append(("text", page[at:], section, aside))
    return runs


def default_weight(kind: str, section: str, aside: bool) -> float:
    """Weight of a word or tag that the labelled pages don't show."""
    return 1.0 if kind == "text" and not aside else -0.1


def main_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The text of the contiguous region with the largest sum of weights, without asides in it.

    Words weigh by the section around them and tags by their name. One scan finds the region
    (the first of equal ones). Blocks and lines are joined by one space.
    """
    runs = page_runs(page) if page else []
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, what, section, aside) in enumerate(runs):
        if total <= 0:
            total, start = 0.0, i
        weight = weights.get((kind, section if kind == "text" else what))
        if weight is None:
            weight = default_weight(kind, section, aside)
        total += weight * (len(what.split()) if kind == "text" else 1)
        if total > best:
            best, best_span = total, (start, i + 1)
    parts = []
    for kind, what, _, aside in runs[best_span[0] : best_span[1]]:
        if kind == "text" and not aside:
            parts.append(html_codec.unescape(what))
        elif kind == "tag" and what not in _INLINE:
            parts.append(" ")
    return " ".join("".join(parts).split())


def _counted(batch: pd.DataFrame) -> pd.DataFrame:
    """Words and tags inside and outside the marked article, by what their weight depends on."""
    counts: Counter = Counter()
    for page in batch["html"]:
        depth = 0
        for kind, what, section, _ in page_runs(page) if page else []:
            if kind == "tag" and what == "article":
                depth = int(section.startswith("article"))
            inside = depth > 0
            counts[kind, section if kind == "text" else what, inside] += len(what.split()) if kind == "text" else 1
    return pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["kind", "name", "inside", "n"])


def learn_weights(pages: DataFrame) -> dict[tuple[str, str], float]:
    """Weights as clipped log odds of lying in the article, from pages that mark one.

    Words outside articles come out negative. Tags are never positive: those that articles are
    made of cost next to nothing, others cost up to 3.
    """
    counts = per_batch(pages.select("html"), _counted, "kind string, name string, inside boolean, n long")
    table = counts.groupBy("kind", "name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    ).where("n >= 20")
    weights = {}
    for kind, name, inside, n in table.collect():
        odds = float(np.clip(np.log((inside + 0.5) / (n - inside + 0.5)), -3, 3))
        weights[kind, name] = odds if kind == "text" else min(odds, 0.0) - 0.01
    return weights


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Weights come from about ``LEARN_ROWS`` of
    the pages that mark an ``<article>``; without such pages, fixed weights hold. Returns one row
    per input row: ``page_id``, ``url``, ``text`` (empty when html is null or has no text) and
    ``n_chars``, its code points. Character references are decoded and white space is one space.
    """
    marked = pages.where(F.lower("html").contains("<article")).select("page_id", "html")
    share = LEARN_ROWS / max(marked.count(), 1)
    spread = F.pmod(F.xxhash64("page_id", F.lit("sample")), F.lit(1 << 30))
    weights = learn_weights(marked.where(spread < int(min(share, 1.0) * (1 << 30))))

    def extract(batch: pd.DataFrame) -> pd.DataFrame:
        texts = [main_text(page, weights) for page in batch["html"]]
        return pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": np.array([len(t) for t in texts], np.int64)})

    return per_batch(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
