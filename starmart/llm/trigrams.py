"""An inverted trigram index for pruning documents that cannot match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A pattern is compiled
to a Boolean query over the trigrams that every match must contain, and the query is evaluated by
intersecting their posting lists.
"""

from collections.abc import Iterable, Mapping
from itertools import product
from math import prod
from re import IGNORECASE, _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, collect_set, expr, when

from starmart.llm.batches import text_bytes

Query = frozenset[frozenset[frozenset[str]]]
"""An OR of alternatives. Each alternative is an AND of clauses, and each clause an OR of trigrams."""

MAX_ALTERNATIVES = 32
MAX_CLAUSE_TRIGRAMS = 16
BLOCK_BYTES = 1024

# One expansion of a pattern: the allowed characters at each position, or None for arbitrary text.
_Path = tuple[frozenset[str] | None, ...]
_ANY_TEXT: list[_Path] = [(None,)]


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query that every matching text satisfies, or return None if no trigram is required.

    The pattern must have the same semantics in Python and Java, and may ignore case only for ASCII.
    """
    parsed = _parser.parse(pattern)
    query = frozenset(
        map(
            _path_to_clauses,
            _expand_sequence(parsed, bool(parsed.state.flags & IGNORECASE)),
        )
    )
    return query if all(query) else None


def collect_trigrams(queries: Iterable[Query]) -> list[str]:
    """Return the sorted, distinct trigrams referenced by the queries."""
    clauses = (
        clause for query in queries for alternative in query for clause in alternative
    )
    return sorted(set().union(*clauses))


def build_inverted_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build an index with one row per three-byte `trigram` and `doc_id` whose text contains it.

    If the queries are known in advance, pass their `trigrams` to get an index far smaller than
    the texts. A full index can be stored and reused for any later query.
    """
    blocks = (
        docs.select("doc_id", text_bytes().alias("data"))
        .filter("length(data) >= 3")
        .selectExpr(
            "doc_id",
            f"""explode(transform(sequence(1, length(data) - 2, {BLOCK_BYTES}),
                at -> substring(data, at, {BLOCK_BYTES + 2}))) AS block""",
        )
    )
    positions = blocks.selectExpr(
        "doc_id", "block", "explode(sequence(1, length(block) - 2)) AS at"
    )
    postings = positions.selectExpr(
        "string(substring(block, at, 3)) AS trigram", "doc_id"
    )
    return (
        postings
        if trigrams is None
        else postings.filter(col("trigram").isin(*trigrams))
    ).distinct()


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` that satisfies at least one query, with the `names` of those queries."""
    doc_trigrams = (
        index.filter(col("trigram").isin(collect_trigrams(queries.values())))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("trigrams"))
    )
    match_exprs = (
        when(_query_to_predicate(query), name) for name, query in queries.items()
    )
    names = array_compact(array(*match_exprs)).cast("array<string>").alias("names")
    return doc_trigrams.select("doc_id", names).filter("size(names) > 0")


def _query_to_predicate(query: Query) -> Column:
    def clause_to_sql(clause: frozenset[str]) -> str:
        literals = (
            f"string(X'{trigram.encode().hex()}')" for trigram in sorted(clause)
        )
        return f"arrays_overlap(trigrams, array({', '.join(literals)}))"

    alternatives = (
        " AND ".join(sorted(map(clause_to_sql, clauses))) for clauses in query
    )
    return expr(" OR ".join(sorted(alternatives)))


def _path_to_clauses(path: _Path) -> frozenset[frozenset[str]]:
    triples = (triple for triple in zip(path, path[1:], path[2:]) if None not in triple)
    return frozenset(
        frozenset(map("".join, product(*triple)))
        for triple in triples
        if prod(map(len, triple)) <= MAX_CLAUSE_TRIGRAMS
    )


def _expand_sequence(items: Iterable[tuple], ignore_case: bool) -> list[_Path]:
    """Expand a parsed sequence into match paths. Unsupported constructs match arbitrary text."""
    paths: list[_Path] = [()]
    for operator, argument in items:
        suffixes = _expand_item(operator.name, argument, ignore_case)
        if len(paths) * len(suffixes) > MAX_ALTERNATIVES:
            suffixes = _ANY_TEXT
        paths = [path + suffix for path in paths for suffix in suffixes]
    return paths


def _expand_item(operator: str, argument, ignore_case: bool) -> list[_Path]:
    match operator, argument:
        case "LITERAL", code:
            return _expand_char_class([code], ignore_case)
        case "IN", members if all(
            kind.name in ("LITERAL", "RANGE") for kind, _ in members
        ):
            bounds = (
                code if kind.name == "RANGE" else (code, code) for kind, code in members
            )
            return _expand_char_class(
                [c for low, high in bounds for c in range(low, high + 1)], ignore_case
            )
        case "BRANCH", (_, branches):
            return [
                path
                for branch in branches
                for path in _expand_sequence(branch, ignore_case)
            ]
        case "SUBPATTERN", (_, flags_on, _, items):
            return _expand_sequence(items, ignore_case or bool(flags_on & IGNORECASE))
        case ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"), (0, 1, items):
            return [(), *_expand_sequence(items, ignore_case)]
        case ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"), (
            min_repeats,
            max_repeats,
            items,
        ):
            # Repetitions beyond the third add no new trigrams.
            suffix = () if min_repeats == max_repeats <= 3 else (None,)
            return [
                path + suffix
                for path in _expand_sequence(
                    list(items) * min(min_repeats, 3), ignore_case
                )
            ]
        case ("AT" | "ASSERT" | "ASSERT_NOT"), _:
            return [()]
    return _ANY_TEXT


def _expand_char_class(code_points: list[int], ignore_case: bool) -> list[_Path]:
    if max(code_points) > 0x7F:
        return _ANY_TEXT
    characters = "".join(map(chr, code_points))
    return [
        (frozenset(characters + characters.swapcase() if ignore_case else characters),)
    ]
