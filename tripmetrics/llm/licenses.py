"""Licence detection for every file in a directory tree, using only DataFrame functions.

Notices in each file are matched to licence templates by the cosine similarity of their sparse
TF-IDF vectors, computed as a join on terms. A file with no match inherits the licence of the
nearest ancestor directory that has a licence file, resolved by a join on ancestor paths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripmetrics.functions.columns import explode_records
from tripmetrics.llm.frames import left_join_null_safe, text_column, temp_column_name
from tripmetrics.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tripmetrics.operators.joins import Lookup, prepare_for_skew_join
from tripmetrics.sources.scratch import Workspace, materialize, workspace

# Assigned to a licence file that matches no template. It still overrides ancestor licences.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*|\.lesser)?(\.(md|txt|rst))?$"
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|hereby granted|redistribut"
)
# Also matches the closing clauses of a header, which do not count as notices on their own.
_CLAUSE_PATTERN = rf"{_LICENSE_KEYWORD_PATTERN}|endorse|warrant"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)copyright +(\(c\)|©|\d{4}).*?(?=all rights reserved|\. |licen[cs]ed |$)"
)
_TOKEN_PATTERN = r"\d+\.\d+|[\p{L}\p{N}]+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Detect the ``license`` of each file from its slash-separated ``path`` and full ``text``.

    ``license_path`` is the file that declares the licence, ``similarity`` is the cosine similarity
    of the match, and ``inherited`` is true if the licence comes from another file. Multiple matches
    are ranked with licence grants ahead of a bare "all rights reserved", then by similarity, then
    by name. All four columns are null if no licence applies, and overwrite existing columns with
    the same names. All rows and other columns are preserved except ``text``, which is dropped and
    never shuffled.

    Null or empty text has no notices. A file without a path cannot inherit a licence. Rows with
    duplicate paths are each matched on their own text. Empty input returns an empty result.
    """
    path = col("path").cast("string")
    text_hash = xxhash64(text_column())
    hashed_files = files.select(path, text_hash.alias("text_hash"), text_column())
    with workspace(files.sparkSession, "licenses") as scratch:
        declared_licenses = materialize(
            _detect_declared_licenses(hashed_files, templates, min_similarity, scratch)
        )
        folder_licenses = materialize(
            _resolve_folder_licenses(hashed_files, declared_licenses)
        )
    declared_col = temp_column_name("own")
    inherited_col = temp_column_name("above")
    result = files.withColumn("text", text_hash)
    result = left_join_null_safe(
        result,
        declared_licenses.withColumnRenamed("match", declared_col),
        path=path,
        text_hash=col("text"),
    )
    result = left_join_null_safe(
        result,
        folder_licenses.withColumnRenamed("match", inherited_col),
        folder=_folder(path),
    )
    match = coalesce(declared_col, inherited_col)
    columns = {name: match[name] for name in ("license", "license_path", "similarity")}
    is_inherited = when(match.isNotNull(), col(declared_col).isNull())
    return result.withColumns({**columns, "inherited": is_inherited}).drop(
        declared_col, inherited_col, "text"
    )


def _detect_declared_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float,
    scratch: Workspace,
) -> DataFrame:
    """Return the best ``match`` per file, dropping unmatched files other than licence files."""
    file_key = ["path", "text_hash"]
    candidates = files.filter(
        col("text").rlike(_LICENSE_KEYWORD_PATTERN) | _is_license_file()
    )
    notices = scratch.save(_extract_notices(candidates, *file_key))
    distinct_notices = notices.select("wording").distinct()
    scores = prepare_for_skew_join(
        _match_templates(distinct_notices, templates, min_similarity)
    )
    matched = notices.withColumn("notice", xxhash64("wording")).join(
        scores, "notice", "left"
    )
    match = struct(
        coalesce("license", lit(UNRECOGNISED)).alias("license"),
        col("path").alias("license_path"),
        "similarity",
    )
    matched = matched.filter(col("license").isNotNull() | _is_license_file())
    return matched.groupBy(*file_key).agg(
        min_by(match, _match_sort_key(match)).alias("match")
    )


def _is_license_file() -> Column:
    return col("path").rlike(_LICENSE_FILE_PATTERN)


def _extract_notices(files: DataFrame, *keys: str) -> DataFrame:
    """Extract candidate licence notices from each file, one ``wording`` per row.

    Candidates are the lines and paragraphs with a licence keyword, those paragraphs concatenated,
    the header from its first clause through its last, the clauses alone in case they are far apart,
    and the full text of a licence file. This lets both one-line notices and long headers match a
    template of similar length.
    """
    text = col("text")
    parts = col("parts")
    clause_indices = col("places")
    nullable_indices = transform(
        parts, lambda part, index: when(part.rlike(_CLAUSE_PATTERN), index)
    )
    split_files = files.withColumn("parts", split(text, _PARAGRAPH_BREAK_PATTERN))
    split_files = split_files.withColumn("places", array_compact(nullable_indices))
    lines, paragraphs = (
        F.filter(segments, lambda segment: segment.rlike(_LICENSE_KEYWORD_PATTERN))
        for segments in (split(text, "\n"), parts)
    )
    first = array_min(clause_indices)
    last = array_max(clause_indices)
    header = F.slice(parts, first + 1, last - first + 1)
    clauses = transform(clause_indices, lambda index: parts[index])
    concatenated = (
        array_join(segments, "\n") for segments in (paragraphs, header, clauses)
    )
    full_notices = array_compact(array(*concatenated, when(_is_license_file(), text)))
    notices = array_distinct(concat(lines, paragraphs, full_notices))
    return split_files.select(*keys, explode_outer(notices).alias("wording"))


def _term_frequencies(texts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram, ignoring copyright holders."""
    normalized = regexp_replace(
        regexp_replace(lower("wording"), _COPYRIGHT_HOLDER_PATTERN, " "),
        "licenc",
        "licens",
    )
    tokenized = texts.select(
        *keys, regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0).alias("tokens")
    )
    key_cols = tokenized.columns[:-1]
    tokens = col("tokens")
    next_tokens = F.slice(tokens, 2, greatest(size(tokens), lit(0)))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    terms = tokenized.select(
        *key_cols, explode(concat(tokens, array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, template_records: list[dict[str, str]]
) -> Lookup:
    """Build an inverted index from ``term`` to its ``idf`` and L2-normalized template weights."""
    templates = spark.range(1).select(explode_records(template_records))
    terms = _term_frequencies(
        templates, "license", xxhash64("wording").alias("template")
    )
    idf = _idf(len(template_records), count("*").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("license", "template")))
    weighted = terms.withColumn("idf", idf).withColumn("unit_weight", weight / norm)
    postings = collect_list(struct("license", "template", "unit_weight")).alias(
        "postings"
    )
    return Lookup.materialized(weighted.groupBy("term", "idf").agg(postings))


def _idf(n_templates: int, doc_frequency: Column) -> Column:
    return 1 + log((1 + n_templates) / (1 + doc_frequency))


def _match_templates(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the ``license`` and ``similarity`` of the templates that match each ``notice``."""
    template_records = [
        {"license": spdx_id, "wording": text}
        for spdx_id, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    terms = _term_frequencies(notices, xxhash64("wording").alias("notice"))
    weight = col("tf") * coalesce("idf", _idf(len(template_records), lit(1)))
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("notice")))
    return (
        _build_template_index(notices.sparkSession, template_records)
        .join_to(terms, ["term"])
        .withColumn("weight", weight / norm)
        .select("notice", "weight", inline("postings"))
        .groupBy("notice", "license", "template")
        .agg(F.round(F.sum(col("weight") * col("unit_weight")), 9).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )


def _match_sort_key(match: Column) -> Column:
    """Build a sort key that orders the best match first."""
    spdx_id = match["license"]
    path = match["license_path"]
    criteria = (
        spdx_id == UNRECOGNISED,
        spdx_id == ALL_RIGHTS_RESERVED,
        -match["similarity"],
        spdx_id,
        path,
    )
    return struct(*(value.alias(f"criterion_{n}") for n, value in enumerate(criteria)))


def _folder(path: Column) -> Column:
    """Return the directory components of a path, starting from the root."""
    parts = split(path, "/")
    return F.filter(
        parts, lambda part, index: (index < size(parts) - 1) & ~part.isin("", ".")
    )


def _resolve_folder_licenses(
    files: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Map each ``folder`` with files to the ``match`` of the nearest licence file in or above it."""
    folder, match = col("folder"), col("match")
    ancestor_licenses = declared_licenses.filter(_is_license_file()).groupBy(
        _folder(col("path")).alias("ancestor")
    )
    ancestor_licenses = prepare_for_skew_join(
        ancestor_licenses.agg(min_by(match, _match_sort_key(match)).alias("match"))
    )
    depths = sequence(lit(0), size(folder))
    ancestors = transform(depths, lambda depth: F.slice(folder, 1, depth))
    return (
        files.select(_folder(col("path")).alias("folder"))
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(ancestor_licenses, "ancestor")
        .groupBy(folder)
        .agg(max_by(match, size("ancestor")).alias("match"))
    )
