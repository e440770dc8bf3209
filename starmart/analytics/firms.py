"""Entity resolution for customers that belong to one firm but have different prefixed codes."""

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    desc,
    expr,
    lit,
    pandas_udf,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StringType

from starmart.functions.text import empty_to_null, null_sentinel
from starmart.operators.columns import drop_null_keys
from starmart.operators.components import connected_components
from starmart.operators.lookup import join_dimension
from starmart.operators.ranking import top_n
from starmart.reports.counts import aggregate_counts, aggregate_with_attributes
from starmart.reports.rankings import DEFAULT_TOP_N
from starmart.sources.schemas import DB, SHEETS
from starmart.storage.scratch import materialize

# Legal forms to strip from company names, in lowercase and without periods.
LEGAL_FORMS = (
    "ag",
    "and co",
    "bv",
    "co",
    "company",
    "coop",
    "corp",
    "corporation",
    "gmbh",
    "group",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
    "sa",
    "sarl",
    "sas",
    "srl",
)

# Minimum normalized Levenshtein similarity: 1 - edit distance / length of the longer name.
MIN_SIMILARITY = 0.8

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


class _MatchRule(NamedTuple):
    """Rule that links sites with the same deletion key and `place` when `condition` holds."""

    allows_typo: bool
    place: str
    condition: str


_MATCH_RULES = (
    _MatchRule(allows_typo=True, place="city", condition="true"),
    # A null city matches if the name has at most one known city in that country.
    _MatchRule(allows_typo=True, place="country", condition="min(city) <=> max(city)"),
    # Relocation. If one source lists a name in two cities, treat them as two firms, not a move.
    _MatchRule(
        allows_typo=False,
        place="0L",
        condition="min(db_city) <=> max(db_city) AND min(sheet_city) <=> max(sheet_city)"
        " AND min(country) <=> max(country)",
    ),
)


def match_across_sources(customers: DataFrame) -> DataFrame:
    """Match each sheet customer to database customers on company and city.

    Matching ignores case, whitespace, punctuation and Unicode composition. The database side is
    first aggregated to one row per join key, so common names do not cause join fan-out.
    """
    company = _normalize_for_matching(customers.company)
    city = _normalize_for_matching(customers.city)
    keyed = customers.withColumn("firm", concat(company, lit(" "), city))
    keyed = materialize(keyed.select("source", "customer_code", "firm"), "plain-names")
    db_matches = (
        drop_null_keys(keyed.where(f"source = '{DB}'"), "firm")
        .groupBy("firm")
        .agg(expr("count(*) AS n_matches"), expr("min(customer_code) AS matched_code"))
    )
    sheet_customers = keyed.where(f"source = '{SHEETS}'")
    return join_dimension(
        sheet_customers, db_matches, "firm", ["customer_code"]
    ).selectExpr("customer_code", "coalesce(n_matches, 0) AS n_matches", "matched_code")


def link_similar_customers(
    customers: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Fuzzy-match customers into firms and return each with its firm's code, name and size.

    Names are compared ignoring case, accents, punctuation and legal form. Two names match if
    deleting at most one letter from each makes them equal, which covers a deletion, insertion,
    substitution or transposition. Customers with matching names are linked if they share a city,
    or share a country with at most one known city. Exact name matches are also linked across a
    relocation within a country. A cluster's canonical record is its first database customer.

    Links are transitive, so each name in a cluster is then validated against the canonical name.
    It becomes a separate firm if it scores below `min_similarity` or is also a database customer.

    Customers with the same name and location are first deduplicated into one site. Sites are then
    blocked on their deletion keys, so each name is compared with at most one other.
    """
    customer_sites = materialize(_with_site_keys(customers), "customer-sites")
    components = connected_components(
        _build_site_edges(_build_deletion_keys(customer_sites))
    ).toDF("site", "component")
    first_customer = expr("min(struct(source, customer_code, company, name)) AS first")
    sites = materialize(
        customer_sites.groupBy("site")
        .agg(first_customer, expr("count(*) AS n"))
        .join(components, "site", "left")
        .withColumn("component", coalesce("component", "site"))
        .withColumn("variant", xxhash64("component", "first.name")),
        "linked-sites",
    )
    firms = materialize(_resolve_variant_firms(sites, min_similarity), "firms")
    site_to_firm = join_dimension(
        sites.select("site", "variant"), firms, "variant", ["site"]
    )
    return join_dimension(
        customer_sites, site_to_firm, "site", ["customer_code"]
    ).selectExpr(
        "customer_code",
        "source",
        "company",
        "coalesce(head.customer_code, customer_code) AS firm_code",
        "coalesce(head.company, company) AS firm_name",
        "coalesce(firm_size, 1) AS firm_size",
    )


def top_firms(
    orders: DataFrame, linked_customers: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top firms from `link_similar_customers` by delivered orders.

    Distinct firms with the same name are ranked separately.
    """
    per_customer = drop_null_keys(
        aggregate_with_attributes(orders, linked_customers, "customer_code"),
        "firm_code",
    )
    per_firm = aggregate_counts(per_customer, "firm_code", "firm_name", "firm_size")
    return top_n(per_firm, limit, desc("delivered"), "firm_code")


def _resolve_variant_firms(sites: DataFrame, min_similarity: float) -> DataFrame:
    """Return the canonical record (`head`) and `firm_size` per name `variant` in a cluster."""
    agg_exprs = expr("min(first) AS first"), expr("sum(n) AS n")
    variants = sites.groupBy("component", "variant").agg(*agg_exprs)
    canonical_records = variants.groupBy("component").agg(expr("min(first) AS leader"))
    max_length = "greatest(length(first.name), length(leader.name))"
    is_typo = f"""first.source != '{DB}'
        AND {max_length} - levenshtein(first.name, leader.name) >= {min_similarity} * {max_length}"""
    resolved = join_dimension(
        variants, canonical_records, "component", ["variant"], probe=sites
    ).selectExpr(
        "variant",
        "n",
        f"IF({is_typo}, leader, first) AS head",
        "head.customer_code AS firm",
    )
    firm_sizes = resolved.groupBy("firm").agg(expr("sum(n) AS firm_size"))
    return resolved.join(firm_sizes, "firm").select("variant", "head", "firm_size")


def _with_site_keys(customers: DataFrame) -> DataFrame:
    """Add the normalized name, hashes of city and country, and a hash of all three as `site`."""
    legal_form_pattern = (
        rf"(?<![{_LETTER_OR_DIGIT}])(?:{'|'.join(LEGAL_FORMS)})(?![{_LETTER_OR_DIGIT}])"
    )
    company = _fold_case_and_accents(customers.company)
    base_name = _strip_non_alphanumeric(regexp_replace(company, legal_form_pattern, ""))
    location_cols = {
        "city": customers.city,
        "country": null_sentinel(customers.country_region),
    }
    normalized = customers.withColumns(
        {
            "name": coalesce(base_name, _strip_non_alphanumeric(company)),
            **{
                name: _strip_non_alphanumeric(_fold_case_and_accents(text))
                for name, text in location_cols.items()
            },
        }
    )
    return normalized.selectExpr(
        "customer_code",
        "source",
        "company",
        "name",
        *(f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in location_cols),
        "nvl2(name, xxhash64(name, ifnull(city, '-'), ifnull(country, '-')), NULL) AS site",
    )


def _build_deletion_keys(customer_sites: DataFrame) -> DataFrame:
    """Hash each site's full name (`gap` 0) and its single-letter deletions into blocking keys."""
    sites = (
        drop_null_keys(customer_sites, "site")
        .groupBy("site", "name", "city", "country")
        .agg(
            expr(f"max(city) FILTER (WHERE source = '{DB}') AS db_city"),
            expr(f"max(city) FILTER (WHERE source = '{SHEETS}') AS sheet_city"),
        )
    )
    return (
        sites.selectExpr("*", "explode(sequence(0, length(name))) AS gap")
        # Never delete digits, since they distinguish branches.
        .where("gap = 0 OR substr(name, gap, 1) NOT BETWEEN '0' AND '9'")
        .selectExpr(
            "*", "xxhash64(left(name, gap - 1) || substr(name, gap + 1)) AS spelling"
        )
        .drop("name")
    )


def _build_site_edges(deletion_keys: DataFrame) -> DataFrame:
    """Link each site to the smallest site key in each block that satisfies a `_MATCH_RULES` rule."""
    stack_args = ", ".join(
        f"{rule_index}, IF(gap = 0 OR {rule.allows_typo}, {rule.place}, NULL)"
        for rule_index, rule in enumerate(_MATCH_RULES)
    )
    # Most keys belong to a single site. Filtering them out first avoids most of the wider shuffle.
    key_flags = deletion_keys.groupBy("spelling").agg(
        expr("min(site) < max(site) AS shared")
    )
    candidates = materialize(
        join_dimension(
            deletion_keys,
            materialize(key_flags.where("shared"), "spellings"),
            "spelling",
            ["site"],
        )
        .where("shared")
        .selectExpr("*", f"stack({len(_MATCH_RULES)}, {stack_args}) AS (rule, place)")
        .where("place IS NOT NULL")
        .withColumn("meeting", xxhash64("rule", "place", "spelling")),
        "shared-spellings",
    )
    conditions = ", ".join(rule.condition for rule in _MATCH_RULES)
    anchors = (
        candidates.groupBy("meeting", "rule")
        .agg(
            expr("min(site) AS anchor"),
            expr(f"min(site) < max(site) AND array({conditions})[rule] AS links"),
        )
        .where("links")
    )
    return (
        join_dimension(candidates, anchors, "meeting", ["site"])
        .where("links")
        .select("site", "anchor")
    )


def _normalize_for_matching(text: Column) -> Column:
    """NFC-normalize, lowercase and keep only alphanumerics. Return null if the result is empty."""
    return _strip_non_alphanumeric(_normalize_unicode_lower(text, "NFC"))


def _fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip accents and periods."""
    return regexp_replace(_normalize_unicode_lower(text, "NFKD"), r"[\p{Mn}.]+", "")


def _strip_non_alphanumeric(text: Column) -> Column:
    return empty_to_null(regexp_replace(text, f"[^{_LETTER_OR_DIGIT}]+", ""))


def _normalize_unicode_lower(text: Column, form: str) -> Column:
    """Normalize to the given Unicode `form`, lowercase, and map final sigma to regular sigma.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @pandas_udf(StringType())
    def normalize_and_lowercase(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form).str.lower().str.replace("ς", "σ")

    return normalize_and_lowercase(text)
