"""Hierarchical empirical Bayes priors, estimated from other documents with the same host and path.

Each path's rate follows a beta distribution centred on its host's rate, and each host's rate follows one centred on
the corpus rate. Their concentrations are estimated from the corpus by the method of moments. Sites with few documents
are therefore shrunk towards the parent level, while large sites stay close to their observed rate.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import sigmoid
from fitloom.llm.joins import salted_join
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.storage import materialize

# Cap on the prior strength, in documents. With no between-site variance it would otherwise be infinite.
_MAX_PRIOR_STRENGTH = 1e9
_MIN_RATE = 1e-6


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercase host without `www.` and its first path directory. Each is null if missing."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.nullif(
        F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1),
        F.lit(""),
    )


def with_site_posteriors(
    scored: DataFrame, base_rates: Mapping[str, float], salt: Column
) -> DataFrame:
    """For each named trait, add `<name>_prior` and the posterior `<name>` to rows with a `host` and a `path`.

    `<name>_logit` holds the log odds from a classifier trained with a positive rate of `base_rates[name]`. Subtracting
    the base-rate log odds gives the text's log-likelihood ratio, which is then combined with the site prior. The prior
    is a leave-one-out estimate, to avoid counting the document twice. Null hosts form one group, as do null paths
    within each host. `scored` is read more than once, and `salt` should vary across its rows.
    """
    probabilities = {name: sigmoid(F.col(f"{name}_logit")) for name in base_rates}
    sums = [
        F.sum(probability).alias(f"path_{name}")
        for name, probability in probabilities.items()
    ]
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("path_size"), *sums)
    hosts = paths.groupBy("host").agg(
        *[
            F.sum(f"path_{name}").alias(f"host_{name}")
            for name in ("size", *probabilities)
        ]
    )
    site_stats = materialize(salted_join(paths, hosts, ["host"], F.col("path")))

    enriched = salted_join(scored, site_stats, ["host", "path"], salt)
    for name, probability in probabilities.items():
        rate, host_strength, path_strength = _fit_hierarchical_prior(site_stats, name)
        prior = F.lit(rate)
        for level, strength in (("host", host_strength), ("path", path_strength)):
            prior = (F.col(f"{level}_{name}") - probability + strength * prior) / (
                F.col(f"{level}_size") - 1 + strength
            )
        log_odds = (
            F.col(f"{name}_logit") - _logit(F.lit(base_rates[name])) + _logit(prior)
        )
        enriched = enriched.withColumns(
            {f"{name}_prior": prior, name: sigmoid(log_odds)}
        )
    return enriched.drop(*set(site_stats.columns) - {"host", "path"})


def _fit_hierarchical_prior(
    site_stats: DataFrame, name: str
) -> tuple[float, float, float]:
    """Return the corpus rate and the host-level and path-level prior strengths, as document pseudo-counts."""
    path_size = F.col("path_size").cast("double")
    host_size = F.col("host_size").cast("double")
    path_rate = F.col(f"path_{name}") / path_size
    host_rate = F.col(f"host_{name}") / host_size
    terms = {
        "documents": path_size,
        "positives": path_size * path_rate,
        "hosts": path_size / host_size,
        "host_squares": path_size * host_rate**2,
        "size_squares": path_size * host_size,
        "path_scatter": path_size * (path_rate - host_rate) ** 2,
        "path_chance": host_rate * (1 - host_rate) * (1 - path_size / host_size),
        "path_most": host_rate
        * (1 - host_rate)
        * (1 - path_size / host_size)
        * path_size,
    }
    sums = collect_single_row(
        site_stats.agg(
            *[F.zeroifnull(F.sum(term)).alias(key) for key, term in terms.items()]
        )
    )
    num_documents = max(sums["documents"], 1)
    rate = sums["positives"] / num_documents
    host_strength = _estimate_prior_strength(
        scatter=sums["host_squares"] - num_documents * rate**2,
        by_chance=rate * (1 - rate) * (sums["hosts"] - 1),
        at_most=rate
        * (1 - rate)
        * (num_documents - sums["size_squares"] / num_documents),
    )
    return (
        rate,
        host_strength,
        _estimate_prior_strength(
            sums["path_scatter"], sums["path_chance"], sums["path_most"]
        ),
    )


def _estimate_prior_strength(scatter: float, by_chance: float, at_most: float) -> float:
    """Estimate the beta prior's strength, as a document pseudo-count, from the intraclass correlation.

    `scatter` is the observed between-site sum of squares. Its expected value is `by_chance` if all sites share one
    rate, and `at_most` if each site contains only one class. Its relative position between the two estimates the
    correlation of documents within a site (Kleinman 1973).
    """
    scatter_range = at_most - by_chance
    correlation = (scatter - by_chance) / scatter_range if scatter_range > 1e-9 else 0.0
    return 1 / min(max(correlation, 1 / _MAX_PRIOR_STRENGTH), 0.5) - 1


def _logit(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return F.log(clipped / (1 - clipped))
