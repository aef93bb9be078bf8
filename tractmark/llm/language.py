"""Bayesian language identification that combines a page's text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a byte trigram model. The reliability of language declarations is
estimated from the corpus. The host prior is estimated from the host's other pages, with hierarchical
smoothing towards the other hosts in its domain, then the other domains in its top-level domain (TLD),
then a fixed prior for that TLD.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import (
    Sql,
    array,
    decoded,
    aliased_columns,
    quoted,
    with_columns,
)
from tractmark.llm.batches import (
    flatten,
    limit_arrow_batch_size,
    matrix_to_lists,
    lengths_to_offsets,
    apply_text_udf,
    reduce_rows,
    mix_bits,
    slice_batches,
)
from tractmark.llm.tables import Workspace, unpacked
from tractmark.operators.joins import skew_join

MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
TLDS_BY_LANGUAGE = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}

_NUM_HASH_BUCKETS = 2**16
_TRIGRAM_SMOOTHING = 0.01
# Prior odds of a TLD's dominant language, and of a declared language, against all other languages combined.
_TLD_ODDS = 4
_DECLARATION_ODDS = 9

# Stop at the next tag with the same name to avoid quadratic time on pages with many unclosed elements.
_UNTIL_SAME_TAG_PATTERN = r"(?:[^<]++|<(?!/?\k<frame>[\s/>]))*+"
_NESTED_FRAME_PATTERN = rf"<\k<frame>{_UNTIL_SAME_TAG_PATTERN}</\k<frame>\s*>"
# Matches comments, scripts and styles, closed nav/footer/aside elements, tags and character references.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(?<code>script|style)(?=[\s/>]).*?(?:</\k<code>\s*>|\z)"
    r"|<(?<frame>nav|footer|aside)(?=[\s/>])"
    rf"{_UNTIL_SAME_TAG_PATTERN}(?:{_NESTED_FRAME_PATTERN}{_UNTIL_SAME_TAG_PATTERN})*+</\k<frame>\s*>"
    r"|<[^<>]*+>|&#?\w++;"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[a-z][^.]*+))$"
)
_TLD_PATTERN = r"\.([a-z][^.]*+)$"


@dataclass(frozen=True)
class TrigramLanguageModel:
    """The log probability of each hashed byte trigram in each language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_text_model(documents: DataFrame) -> TrigramLanguageModel:
    """Train a trigram model on each ``text`` labelled with a ``lang``. With no such rows, it predicts ``und``."""
    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.select("lang", "text").dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = languages or [UNDETERMINED]
    partial_counts = labelled.mapInArrow(
        partial(_count_trigrams, languages=languages), "cell long, count long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(*aliased_columns(count="sum(count)"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_HASH_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    freqs = counts / counts.sum(axis=1, keepdims=True).clip(1)
    return TrigramLanguageModel(
        languages,
        np.log(freqs + _TRIGRAM_SMOOTHING / _NUM_HASH_BUCKETS).astype(np.float32),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the visible ``text``, the ``declared`` language and the ``host`` from ``html`` and ``url``.

    Existing columns with those names are overwritten, and all others pass through. A null ``html`` gives
    a null text and declaration. The host is null if ``url`` is null, and empty if the URL has no host.
    """
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return pages.withColumns(
        {
            "text": F.regexp_replace("html", _BOILERPLATE_PATTERN, " "),
            "declared": F.coalesce(*declarations),
            "host": F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1),
        }
    )


def identify_languages(
    evidence: DataFrame,
    model: TrigramLanguageModel,
    keys: Sequence[str],
    prior_strength: float = 2.0,
) -> DataFrame:
    """Predict the most probable language of each row from its ``text``, ``declared`` language and ``host``.

    Returns the ``keys`` columns, then ``lang``, its ``probability``, ``text_lang`` (the text-only
    prediction) and ``declared``. Each level of the prior contributes ``prior_strength`` pseudo-counts to
    the level below. ``host`` can be any string, such as the source of a plain-text document.

    Texts are never truncated. A text that is null or shorter than three bytes contributes no evidence and
    has a null ``text_lang``. Declarations that are null or unknown to the model are also ignored. Rows
    without a host share one prior. Ties are broken alphabetically. Duplicate rows are each counted and
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    log_probs = evidence.sparkSession.sparkContext.broadcast(model.log_probabilities)
    host = F.coalesce(F.lower("host"), F.lit(""))
    scored = evidence.select(
        F.struct(*keys).alias("row"),
        F.lower("declared").alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
        F.regexp_extract(host, _TLD_PATTERN, 1).alias("suffix"),
        apply_text_udf(
            lambda texts: _compute_text_likelihoods(texts, log_probs.value),
            "array<double>",
            F.col("text"),
        ).alias("vote"),
    )
    joint = array(
        f"if(has_text, vote[{i}], 1D) * coalesce(markup[{i}], 1D) * prior[{i}]"
        for i in range(len(model.languages))
    )

    def argmax_language_sql(weights: Sql) -> Sql:
        position = f"int(array_position({weights}, array_max({weights})))"
        return f"element_at({array(map(quoted, model.languages))}, {position})"

    with Workspace(evidence.sparkSession) as workspace:
        scored = workspace.stage(
            scored.withColumn("member", F.monotonically_increasing_id())
        )
        rows = _with_language_prior(
            scored,
            ["host", "domain", "suffix"],
            model.languages,
            prior_strength,
            workspace,
        )
        rows = rows.join(
            F.broadcast(_declaration_likelihoods(scored, model.languages)),
            "declared",
            "left",
        )
        predictions = unpacked(
            with_columns(rows, has_text="array_max(vote) > 0").transform(
                with_columns, joint=joint
            ),
            lang=F.expr(argmax_language_sql("joint")),
            probability=F.expr(f"array_max(joint) / {_array_sum_sql('joint')}"),
            text_lang=F.expr(f"if(has_text, {argmax_language_sql('vote')}, NULL)"),
            declared=F.col("declared"),
        )
        return workspace.keep(predictions)


def _with_language_prior(
    members: DataFrame,
    levels: list[str],
    languages: list[str],
    strength: float,
    workspace: Workspace,
) -> DataFrame:
    """Add a leave-one-out ``prior`` to each ``member``, from the ``vote`` of the others in its first-level group.

    Each group contributes one normalized vote to its parent level, so a large host cannot dominate its TLD.
    """
    if not levels:
        tld_lang = decoded(
            "suffix",
            {tld: lang for lang in TLDS_BY_LANGUAGE for tld in TLDS_BY_LANGUAGE[lang]},
        )
        odds = _TLD_ODDS * max(len(languages) - 1, 1)
        weights = f"transform({array(map(quoted, languages))}, code -> if(code <=> {tld_lang}, {odds}D, 1D))"
        return _with_normalized_weights(members, "prior", weights)
    members = with_columns(members, place=f"struct({', '.join(levels)})")
    groups = members.groupBy("place").agg(
        *aliased_columns(votes=_sum_votes_sql(languages))
    )
    groups = _with_normalized_weights(
        groups.selectExpr("place AS member", "place.*", "votes"), "vote", "votes"
    )
    groups = _with_language_prior(
        workspace.stage(groups), levels[1:], languages, strength, workspace
    )
    group_priors = groups.selectExpr(
        "member AS place", "votes AS all_votes", "prior AS above"
    )
    other_votes = "zip_with(all_votes, vote, (total, own) -> greatest(total - own, 0D))"
    weights = f"zip_with({other_votes}, above, (count, share) -> count + {strength!r}D * share)"
    return _with_normalized_weights(
        skew_join(members, group_priors, "place", "member"), "prior", weights
    )


def _declaration_likelihoods(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Estimate P(declared | true language), returning one row per ``declared`` language."""
    declared_df = scored.filter(F.col("declared").isin(languages))
    counts = np.where(
        np.eye(len(languages)), _DECLARATION_ODDS, 1 / max(len(languages) - 1, 1)
    )
    for lang, votes in (
        declared_df.groupBy("declared")
        .agg(*aliased_columns(votes=_sum_votes_sql(languages)))
        .collect()
    ):
        counts[languages.index(lang)] += votes
    likelihoods = pa.table(
        {"declared": languages, "markup": matrix_to_lists(counts / counts.sum(axis=0))}
    )
    return scored.sparkSession.createDataFrame(likelihoods)


def _sum_votes_sql(languages: list[str]) -> Sql:
    return array(f"sum(vote[{i}])" for i in range(len(languages)))


def _array_sum_sql(weights: Sql) -> Sql:
    return f"reduce({weights}, 0D, (total, weight) -> total + weight)"


def _with_normalized_weights(df: DataFrame, column: str, weights: Sql) -> DataFrame:
    df = with_columns(df, **{column: weights}).transform(
        with_columns, _total=_array_sum_sql(column)
    )
    normalized = f"transform({column}, weight -> if(_total > 0, weight / _total, 0D))"
    return with_columns(df, **{column: normalized}).drop("_total")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every byte trigram, and the offsets that delimit each text's trigrams."""
    data, offsets = flatten(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
    data = data.astype(np.uint32)
    is_trigram_end = np.ones(len(data) + 2, bool)
    is_trigram_end[offsets] = is_trigram_end[offsets + 1] = False
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[is_trigram_end[2:-2]]
    return (mix_bits(trigrams) & _NUM_HASH_BUCKETS - 1).astype(
        np.intp
    ), lengths_to_offsets((np.diff(offsets) - 2).clip(0))


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * _NUM_HASH_BUCKETS, np.int64)
    for batch in slice_batches(batches):
        buckets, offsets = _hash_trigrams(batch["text"])
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        np.add.at(
            counts,
            np.repeat(lang_indices * _NUM_HASH_BUCKETS, np.diff(offsets)) + buckets,
            1,
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _compute_text_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> pa.Array:
    """Return each text's per-language likelihoods, normalized to sum to 1, or zeros if it has no trigrams."""
    buckets, offsets = _hash_trigrams(texts)
    sums = np.column_stack(
        [
            reduce_rows(np.add, table.take(buckets), offsets)
            for table in log_probabilities
        ]
    )
    lengths = np.diff(offsets)[:, None]
    # Trigrams overlap and words repeat, so evidence grows only with the square root of the length.
    likelihoods = np.exp(
        (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(lengths.clip(1))
    )
    return matrix_to_lists(
        likelihoods / likelihoods.sum(axis=1, keepdims=True) * (lengths > 0)
    )
