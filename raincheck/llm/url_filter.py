"""Classify URLs using host rules and a weighted term blocklist matched with an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_extract

from raincheck.llm.expressions import lower_ascii
from raincheck.llm.runtime import Columns, map_batches

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CLASSIFIED_URLS_SCHEMA = """page_id long, host string, path string, rule string, verdict string,
    strict_hits int, soft_hits int, soft_weight double, terms array<string>"""


class HostRule(NamedTuple):
    """An allow or block rule for a host (ASCII case-insensitive) and its subdomains, scoped to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class TermBlocklist(NamedTuple):
    """Terms that indicate unwanted sites. A space in a term matches any single separator character.

    A single strict term blocks a URL. Soft terms block it if at least ``min_soft_terms`` distinct terms match
    and their weights sum to at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# A baseline blocklist for adult, gambling, counterfeit-drug and piracy sites.
DEFAULT_TERM_BLOCKLIST = TermBlocklist(
    strict=(
        "camgirls",
        "hentai",
        "keygen",
        "online casino",
        "porn",
        "porno",
        "warez",
        "xxx",
    ),
    soft={
        "adult": 0.5,
        "betting": 0.7,
        "bonus": 0.3,
        "casino": 0.8,
        "cheap": 0.3,
        "crack": 0.5,
        "dating": 0.5,
        "escort": 0.8,
        "free": 0.2,
        "jackpot": 0.7,
        "nude": 0.8,
        "pills": 0.7,
        "poker": 0.6,
        "replica": 0.7,
        "sex": 0.7,
        "slots": 0.6,
        "torrent": 0.6,
        "viagra": 0.9,
        "webcam": 0.4,
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[HostRule] = (),
    vocabulary: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Classify each (``page_id``, ``url``) row in a single pass without a shuffle.

    - ``host`` is the ASCII-lowercased text after the first ``://``, up to ``/``, ``?`` or ``#``; ``path``
      follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    - ``rule`` is the name of the longest matching rule, or null. Block rules take precedence on ties.
    - ``verdict`` comes from that rule, falling back to the term blocklist. A null or empty URL is allowed.
    - ``strict_hits`` and ``soft_hits`` count case-insensitive term matches in the whole percent-decoded URL.
      Matches adjacent to a letter are ignored, so ``essex`` is not flagged. ``terms`` lists the distinct
      matched terms, and ``soft_weight`` sums the weights of the distinct soft terms.

    Duplicate rows and rows with a null id are classified like any other.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        col("page_id").cast("long"), make_valid_utf8(url).alias("url")
    ).withColumns(
        {
            "host": lower_ascii(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract("url", _HOST_AND_PATH_PATTERN, 2),
        }
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        classifier = _UrlClassifier(rules, vocabulary)
        for batch in batches:
            results = map(
                classifier,
                *(batch[name].to_pylist() for name in ("url", "host", "path")),
            )
            yield batch["page_id"], batch["host"], batch["path"], *zip(*results)

    return map_batches(parsed, classify_batches, _CLASSIFIED_URLS_SCHEMA)


class _SeparatorTable(dict):
    """A translation table that maps every non-alphanumeric character to a space."""

    def __missing__(self, codepoint: int) -> int:
        return self.setdefault(
            codepoint, codepoint if chr(codepoint).isalnum() else ord(" ")
        )


class _UrlClassifier:
    """Classifies a URL in time independent of the number of hosts with rules and the number of blocklist terms."""

    def __init__(self, rules: Iterable[HostRule], vocabulary: TermBlocklist):
        self._vocabulary = vocabulary
        self._strict = set(vocabulary.strict)
        self._separators = _SeparatorTable()
        self._rules_by_host = defaultdict(list)
        for rule in rules:
            self._rules_by_host[rule.host.encode().lower().decode()].append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules_by_host), default=0
        )
        self._automaton = ahocorasick.Automaton()
        for term in [*vocabulary.soft, *vocabulary.strict]:
            normalized_term = self._folded(term)
            self._automaton.add_word(normalized_term, (term, len(normalized_term)))
        self._automaton.make_automaton()

    def __call__(self, url: str, host: str, path: str) -> tuple:
        hits = list(self._hits(url))
        strict_hits = sum(term in self._strict for term in hits)
        terms = sorted(set(hits))
        weights = [
            self._vocabulary.soft[term] for term in terms if term not in self._strict
        ]
        soft_weight = round(sum(weights, 0.0), 9)
        meets_soft_threshold = (
            len(weights) >= self._vocabulary.min_soft_terms
            and soft_weight >= self._vocabulary.min_soft_weight
        )
        rule = self._rule(host, path)
        verdict = (
            rule.verdict
            if rule
            else BLOCK if strict_hits or meets_soft_threshold else ALLOW
        )
        return (
            rule and rule.name,
            verdict,
            strict_hits,
            len(hits) - strict_hits,
            soft_weight,
            terms,
        )

    def _rule(self, host: str, path: str) -> HostRule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        rules = (
            rule for domain in domains for rule in self._rules_by_host.get(domain, ())
        )
        matching_rules = (rule for rule in rules if path.startswith(rule.path))
        return max(
            matching_rules,
            key=lambda rule: (len(rule.name), rule.verdict == BLOCK),
            default=None,
        )

    def _hits(self, url: str) -> Iterator[str]:
        text = f" {self._folded(unquote(url))} "
        for end_index, (term, length) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if (
                not text[end_index - length].isalpha()
                and not text[end_index + 1].isalpha()
            ):
                yield term

    def _folded(self, text: str) -> str:
        return text.casefold().translate(self._separators)
