"""Detect file licenses by TF-IDF cosine similarity to templates and by inheritance from ancestor folders.

Only DataFrame operations are used. Each text is scanned once, and only its legal passages are passed downstream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from muster.llm.columns import evaluate_once, text_or_empty
from muster.llm.joins import join_group_totals
from muster.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEMPLATES
from muster.workspace import materialize, create_small_dataframe

# The SPDX value for a license file that matches no template.
UNRECOGNISED_LICENSE = "NOASSERTION"

# Limits the size of the broadcast template vectors, which have at most one term per character.
MAX_TEMPLATE_CHARS = 4_000_000

_LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|mit|apache|bsd))?$"
_LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "permitted",
    "warrant",
    "liab",
    "distribut",
    "disclaim",
    "public domain",
    "unencumbered",
    "creative commons",
    "cc by",
    "cc-by",
    "gpl",
)
_LINE_OR_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) (?=[A-Z])"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])[ \t\r]*+\n"

# Lines with legal keywords are grouped into one notice if they are at most this many lines apart.
_MAX_GAP = 5


def _has_legal_keyword(text: Column) -> Column:
    return lower(text).rlike("|".join(_LEGAL_KEYWORDS))


def _extract_notices(lines: Column) -> Column:
    """Return lines with legal keywords, spans of nearby such lines, and their legal sentences (even if wrapped)."""

    def build_notices(legal_line_nos: Column) -> Column:
        def exceeds_max_gap(line_no: Column, neighbor_idx: Column) -> Column:
            return coalesce(
                F.abs(line_no - get(legal_line_nos, neighbor_idx)) > _MAX_GAP, lit(True)
            )

        span_starts = F.filter(
            legal_line_nos, lambda line_no, i: exceeds_max_gap(line_no, i - 1)
        )
        span_ends = F.filter(
            legal_line_nos, lambda line_no, i: exceeds_max_gap(line_no, i + 1)
        )
        spans = zip_with(
            span_starts,
            span_ends,
            lambda start, end: array_join(
                F.slice(lines, start + 1, end - start + 1), "\n"
            ),
        )
        sentences = F.filter(
            flatten(
                transform(spans, lambda text: split(text, _SENTENCE_BREAK_PATTERN))
            ),
            _has_legal_keyword,
        )
        return concat(
            transform(legal_line_nos, lambda line_no: get(lines, line_no)),
            spans,
            sentences,
        )

    return evaluate_once(
        array_compact(
            transform(
                lines, lambda line, line_no: when(_has_legal_keyword(line), line_no)
            )
        ),
        build_notices,
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Return the passages to match: all notices in the text, plus the full text and paragraphs of a license file."""
    empty_array = array().cast("array<string>")
    notices = when(
        _has_legal_keyword(text),
        evaluate_once(split(text, _LINE_OR_SENTENCE_END_PATTERN), _extract_notices),
    ).otherwise(empty_array)
    license_file_passages = when(
        is_license_file, array_append(split(text, r"\n[ \t\r]*+\n"), text)
    ).otherwise(empty_array)
    return array_distinct(concat(notices, license_file_passages))


def _compute_term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of words, version numbers and bigrams, one row per key and term."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    normalized_text = replace(lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(
        normalized_text, lit(r"\p{L}++|[0-9]++(?:\.[0-9]++)?"), 0
    )
    terms_df = texts_df.select(
        *keys, explode(evaluate_once(words, append_bigrams)).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's L2-normalized TF-IDF vector as ``(term, idf, template, license, weight)`` rows."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters."
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    tf_df = _compute_term_frequencies(
        create_small_dataframe(
            spark, rows, "template int, license string, text string"
        ),
        "template",
        "license",
    )
    idf = 1 + log(
        (1 + len(templates)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return tf_df.withColumn("idf", idf).select(
        "term", "idf", "template", "license", (weight / l2_norm).alias("weight")
    )


def _find_best_matches(
    passages_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``match`` of each distinct passage, if any. All steps reuse the first shuffle's partitioning."""
    template_vectors_df = materialize(
        _build_template_vectors(passages_df.sparkSession, templates)
    )
    tf_df = _compute_term_frequencies(
        passages_df.dropDuplicates(["passage"]), "passage"
    )
    tf_idf_df = tf_df.join(
        broadcast(template_vectors_df.select("term", "idf").distinct()), "term", "left"
    )
    # Out-of-vocabulary terms, such as names and years, get half the IDF that the rarest template term would.
    weight = col("tf") * coalesce("idf", lit((1 + math.log(1 + len(templates))) / 2))
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
    shared_terms_df = tf_idf_df.select(
        "passage", "term", (weight / l2_norm).alias("own")
    ).join(broadcast(template_vectors_df), "term")
    cosine = F.round(F.sum(col("own") * col("weight")), 6)
    scores_df = shared_terms_df.groupBy("passage", "template", "license").agg(
        cosine.alias("similarity")
    )
    match = _build_match_struct(col("license"), col("similarity"))
    return (
        scores_df.filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _build_match_struct(license_id: Column, similarity: Column) -> Column:
    """Build a struct that sorts the best match first.

    Many licenses include an "All rights reserved" line, so a match that grants rights takes priority over it.
    """
    priority = (
        when(license_id == UNRECOGNISED_LICENSE, 2)
        .when(license_id == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return struct(
        priority.alias("standing"),
        (-similarity).alias("distance"),
        license_id.alias("license"),
    )


def _resolve_inherited_licenses(
    folders_df: DataFrame, licensed_folders_df: DataFrame
) -> DataFrame:
    """Return the ``grant`` of each distinct ``folder``'s nearest licensed ancestor, including the folder itself."""

    def build_ancestor_paths(path_parts: Column) -> Column:
        depths = sequence(lit(0), size(path_parts))
        return transform(
            depths, lambda depth: array_join(F.slice(path_parts, 1, depth), "/")
        )

    ancestor_paths = evaluate_once(
        array_remove(split("folder", "/"), ""), build_ancestor_paths
    )
    ancestors_df = folders_df.select(
        "folder", posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    licensed_ancestors_df = join_group_totals(
        ancestors_df,
        "ancestor",
        "folder",
        refine=lambda groups: groups.join(licensed_folders_df, "ancestor"),
    )
    return licensed_ancestors_df.groupBy("folder").agg(
        max_by("grant", "depth").alias("grant")
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.6,
    id_column: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return one row per file with its id, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path``.

    ``origin`` is ``notice`` if the file declares its license, ``license_file`` if it is a license file, ``inherited``
    if the license comes from the nearest folder with a license file, and otherwise ``none``, with null license
    columns. ``license_path`` is the file the license was taken from. A license file that matches no template gets
    ``NOASSERTION`` and still overrides license files in ancestor folders. Paths should be prefixed with their
    repository name. ``templates`` holds ``(license, text)`` pairs.

    Ties are broken by license and then by path, in ascending order. Null text is treated as empty, and texts are never
    truncated. A file with a null path inherits no license. Rows with the same id and path, including nulls, all get
    the best match among them. Other columns are ignored, and empty input produces an empty result.
    """
    path_parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    parsed_files_df = materialize(
        files_df.select(
            struct(col(id_column).alias("id"), col(path).alias("path")).alias("file"),
            array_join(
                F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))), "/"
            ).alias("folder"),
            is_license_file.alias("is_license_file"),
            evaluate_once(
                text_or_empty(text),
                lambda full_text: _extract_passages(full_text, is_license_file),
            ).alias("passages"),
        )
    )
    passages_df = parsed_files_df.select(
        "file", explode("passages").alias("text")
    ).withColumn("passage", md5("text"))
    passage_matches_df = _find_best_matches(
        passages_df.select("passage", "text"), templates, min_similarity
    )
    file_matches_df = join_group_totals(
        passages_df.drop("text"),
        "passage",
        "file",
        refine=lambda groups: groups.join(passage_matches_df, "passage"),
    )
    best_matches_df = materialize(
        file_matches_df.groupBy("file").agg(F.min("match").alias("match"))
    )

    fallback_match = when(
        col("is_license_file"),
        _build_match_struct(lit(UNRECOGNISED_LICENSE), lit(None).cast("double")),
    )
    declared_df = (
        parsed_files_df.drop("passages")
        .join(best_matches_df, "file", "left")
        .withColumn("match", coalesce("match", fallback_match))
    )
    declared_grant = when(col("match").isNotNull(), struct("match", "file.path"))
    license_files_by_folder = declared_df.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    inherited_df = _resolve_inherited_licenses(
        parsed_files_df.select("folder").dropna().distinct(),
        license_files_by_folder.agg(F.min(declared_grant).alias("grant")),
    )
    resolved_df = join_group_totals(
        declared_df,
        "folder",
        "file",
        refine=lambda groups: groups.join(inherited_df, "folder"),
        how="left",
    )

    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("match").isNotNull(), "notice")
        .when(col("grant").isNotNull(), "inherited")
        .otherwise("none")
    )
    effective_grant = coalesce(declared_grant, col("grant"))
    return resolved_df.select(
        col("file.id").alias(id_column),
        col("file.path").alias("path"),
        effective_grant["match"].license.alias("license"),
        (-effective_grant["match"].distance).alias("similarity"),
        origin.alias("origin"),
        effective_grant.path.alias("license_path"),
    )
