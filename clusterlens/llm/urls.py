"""URL filters: domain and path rules first, then a weighted vocabulary.

A rule names a host with all its subdomains and the start of a path. Where
none fits, the URL is searched for vocabulary terms with an Aho-Corasick
automaton, which finds every term in one pass. A term counts only between
boundaries (anything but an ASCII letter or digit), so ``sex`` is not found in
``essex``. One strict term rejects a URL; soft terms, each harmless alone,
reject it when the weights of the distinct ones found reach a limit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.text import append

# Words that alone mark a site of pornography, gambling, drugs without prescription or pirated software.
STRICT = tuple(
    "bordell camgirls casino cialis escorts gangbang hentai keygen milf phishing porn porno pornhub viagra warez xnxx xvideos xxx".split()
)

# Words that mark such sites only together, by how seldom they stand in the addresses of other sites.
SOFT_BY_WEIGHT = {
    # Rarely harmless.
    1.5: "apuestas blackjack erotic erotik jackpot levitra malware nude nudes paris-sportifs pills poker replica roulette sexcam slots spam sportwetten torrent tramadol",
    # Harmless about as often as not.
    1.0: "adult bet bets betting bingo clickbait crack cracked dating gewinnspiel glücksspiel lottery pharmacy sex sexe sexo sexy singles wetten xtc",
    # Mostly harmless.
    0.5: "ads banner bonus cheap clicks coupon credit deal deals discount free gratis loan loans offer popup prize promo rich tracker tracking win winner",
}
SOFT = {word: weight for weight, words in SOFT_BY_WEIGHT.items() for word in words.split()}
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)://([^/?#]*)", 1), UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def automaton(terms: Iterable[str]):
    """An Aho-Corasick automaton over the lower-cased terms."""
    import ahocorasick

    machine = ahocorasick.Automaton()
    for term in terms:
        machine.add_word(term.lower(), term.lower())
    if len(machine):
        machine.make_automaton()
    return machine


def terms_in(url: str, machine) -> set[str]:
    """The distinct terms that stand between boundaries in ``url``."""
    if not len(machine):
        return set()
    low = f" {url.lower()} "

    def free(i: int) -> bool:
        return not (low[i].isascii() and low[i].isalnum())

    return {t for end, t in machine.iter(low) if free(end - len(t)) and free(end + 1)}


def judge(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT,
    soft: dict[str, float] | None = None,
    limit: float = 2,
    url: str = "url",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``terms`` and ``verdict`` (allow or block).

    Of the rules that fit, the one with the longest host and path wins (the
    first listed among equals) and ``rule`` shows it as host and path joined.
    Otherwise ``rule`` is null and the vocabulary decides. A null URL or one
    without ``://`` has an empty host and path; a null URL is allowed.
    """
    strict, soft = {t.lower() for t in strict}, {t.lower(): w for t, w in (SOFT if soft is None else soft).items()}

    def make():
        machine = automaton([*strict, *soft])

        def work(urls):
            found = [sorted(terms_in((u or b"").decode(), machine)) for u in urls]
            bad = [any(t in strict for t in f) or sum(soft.get(t, 0) for t in f) >= limit for f in found]
            return pa.array(found, pa.list_(pa.string())), bad

        return work

    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() not in ("host", "path", "rule", "terms", "verdict")]
    wanted = [*dict.fromkeys([*kept, url])]
    judged = append(pages.select(*wanted), "terms array<string>, _bad_ boolean", make, url)
    parts = judged.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = r.host.lower()
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, F.lit(host + r.path)).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    by_terms = F.when(F.col("_bad_"), "block").otherwise("allow")
    return parts.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_terms)}).select(
        *[F.col(f"`{c}`") for c in kept], "host", "path", "rule", "terms", "verdict"
    )
