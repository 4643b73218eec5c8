"""Read-time hiding of blocked terms and domains.

Terms match the lower-cased fact value exactly; domains match when the
lower-cased domain equals an entry or ends with '.' plus an entry (literal
text, no wildcards). Entries are used as written.

A blocklist is small in practice but not bounded by anything, so its size is
checked once (``prepare``): up to ``BROADCAST_ROWS`` entries are broadcast to
every task; beyond that the joins are shuffled equi-joins, which scale with
both sides. Domain entries are matched with an equi-join on every dot-suffix of
the distinct domains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import constants as C
from feedpulse.functions.text import domain_suffixes
from feedpulse.sources.blocklist import terms

BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Blocklist:
    """Distinct blocked terms and listed domains, with their size decisions made."""

    terms: DataFrame
    domains: DataFrame


def prepare(entries: DataFrame | Blocklist) -> Blocklist:
    """Split entries by scope and check their sizes, in one small job."""
    if isinstance(entries, Blocklist):
        return entries
    scoped = entries.where(F.col("scope").isin(C.SCOPE_TERM, C.SCOPE_DOMAIN))
    sizes = {r.scope: r.n for r in scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    n_terms, n_domains = sizes.get(C.SCOPE_TERM, 0), sizes.get(C.SCOPE_DOMAIN, 0)
    term_df, domain_df = terms(entries, C.SCOPE_TERM), terms(entries, C.SCOPE_DOMAIN)
    return Blocklist(
        terms=F.broadcast(term_df) if n_terms <= BROADCAST_ROWS else term_df,
        domains=F.broadcast(domain_df) if n_domains <= BROADCAST_ROWS else domain_df,
    )


def hide_terms(fact: DataFrame, term_col: str, entries: DataFrame | Blocklist,
               hide_blocked: bool = True) -> DataFrame:
    """Fact rows whose lower-cased ``term_col`` is not a blocked term (scope ``termo``)."""
    if not hide_blocked:
        return fact
    blocked = prepare(entries).terms
    return fact.join(blocked, F.lower(fact[term_col]) == blocked["term"], "left_anti")


def hidden_domains(domain_values: DataFrame, entries: DataFrame | Blocklist,
                   domain_col: str = "domain") -> DataFrame:
    """(value, entry) pairs: each lower-cased domain value and each entry that hides it.

    Every domain is expanded to itself and its dot-suffixes, so the match is an
    equi-join on the suffix instead of a nested loop over entries.
    """
    listed = prepare(entries).domains
    expanded = (domain_values.select(F.lower(F.col(domain_col)).alias("value")).distinct()
                .select("value", F.explode(domain_suffixes(F.col("value"))).alias("suffix")))
    return (expanded.join(listed, expanded["suffix"] == listed["term"], "inner")
            .select("value", "term"))


def hide_domains(fact: DataFrame, entries: DataFrame | Blocklist, hide_blocked: bool = True,
                 domain_col: str = "domain") -> DataFrame:
    """Fact rows whose lower-cased domain is neither a listed domain nor a subdomain of one."""
    if not hide_blocked:
        return fact
    blocked = hidden_domains(fact.select(domain_col), entries, domain_col).select("value").distinct()
    return fact.join(blocked, F.lower(fact[domain_col]) == blocked["value"], "left_anti")
