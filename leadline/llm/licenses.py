"""License detection by TF-IDF cosine similarity to templates, with inheritance from the nearest license file.

Vectors are stored as sparse (passage, term) rows, and dot products are computed by joining on the term. Passages are
deduplicated across files before scoring. A false permissive match would admit restricted text, so unrecognized
license terms are reported as unknown and never replaced by an inherited license. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from leadline.cluster import materialize
from leadline.llm.expressions import bind_once, indices, extract_matches
from leadline.llm.license_templates import build_default_templates
from leadline.operators.joins import join_lookup

# SPDX value for license terms that are present but could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)\A((un)?licen[cs]e|copying)([-_](?:[a-z0-9-]|\.[0-9])++)?(\.(txt|md|rst|lesser|lib|apache|bsd|mit))?\z"
NOTICE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut|permission|ed under|proprietary|prohibited"
    r"|forbidden|commercial|commons clause"
)

# Phrases that declare license terms, and phrases that restrict uses allowed by open licenses.
DECLARATION_PATTERN = (
    r"(?im)\b(?:licen[cs]ed under|(?:released|distributed) under\b[^\n]{0,60}(?:licen[cs]e|terms|gpl|\bcc\b)"
    r"|subject to the terms of|permission is hereby granted|redistribution and use in)|^\W*+licen[cs]e: *+\S"
)
RESTRICTION_PATTERN = (
    r"(?i)proprietary (?:and|&) confidential|confidential (?:and|&) proprietary|commons clause"
    r"|\b(?:copying|distribution|reproduction)\b[^.]{0,80}\b(?:is|are) (?:strictly )?(?:prohibited|forbidden)"
    r"|(?!(?-i:NonCommercial))non-?commercial (?:use|purposes) only|not (?:be used )?for commercial"
).replace(" ", r"[\s#/*;-]++")

# Similarity threshold per passage kind. Identifiers and headings are short, so one word can change the license.
MIN_SIMILARITY = {"identifier": 0.999, "heading": 0.9, "file": 0.75}

# Minimum similarity gap between the best license and the runner-up.
SIMILARITY_MARGIN = 0.02

_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:([-+.:()\w \t]*+)"
_SPDX_MODIFIER_PATTERN = r"(?i)\bWITH\s++[-.\w]++|\s(?:AND|OR)\s|-only\b|-or-later\b"
_LICENSE_SENTENCE_PATTERN = (
    r"(?imd)^[^\w\n]*+(?:licen[cs]ed|released|distributed) under .*\.[^\w\n]*+$"
)
_PARAGRAPH_PATTERN = r"\W*+(?:[^\w\n]*+\w[^\n]*+\n?)++"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
_COMMENT_MARKER_PATTERN = r"(?:#|//|/?\*|--|;)"
_COMMENT_BLOCK_PATTERN = rf"(?md)(?:^[ \t]*+{_COMMENT_MARKER_PATTERN}.*+\n?)++"
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#/*;=-]*+\n"
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright\W{0,3}+(?:c\W{1,2}+)?[0-9]{4}[^\n.]*?(?=all rights|licensed|\.|\n|\z)"
)
_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)*+"
_TOKEN_PATTERN = rf"[a-z]++|{_NUMBER_PATTERN}"

# Boilerplate words that are common to all notices and do not distinguish between licenses.
_STOP_WORDS = [
    "a",
    "an",
    "distributed",
    "identifier",
    "is",
    "licence",
    "licenced",
    "license",
    "licensed",
    "of",
    "released",
]
_STOP_WORDS += ["spdx", "the", "this", "under", "version", "work"]


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Return the effective license for each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    A header is any line, paragraph or comment block that mentions licensing, regardless of its position or the text's
    length, or any identifier in an SPDX tag. A license file (LICENSE, COPYING, etc.) is matched on its full text, or on
    its heading for templates with ``may_head`` set. These passages are compared with ``templates`` (``license``,
    ``text``, ``grants`` and optionally ``may_head``), which default to common licenses. A match must reach
    ``min_similarity`` or the ``MIN_SIMILARITY`` for its kind, mention the template's version and outscore every other
    license by ``SIMILARITY_MARGIN``.

    A file is ``NOASSERTION`` if it has an unrecognized declaration (``DECLARATION_PATTERN``) or tag, or any restriction
    (``RESTRICTION_PATTERN``). Otherwise its detected licenses are joined by ``AND``, or by ``OR`` if its only tag offers
    a choice; a reservation of rights applies only when nothing else is found. Only files with no license terms inherit
    from the nearest ancestor directory that has a license file. If that directory has several, an unrecognized one
    takes precedence, followed by the closest match.

    The result has ``doc_id``, ``repo``, ``path``, ``license``, ``similarity`` and ``origin`` (``header``,
    ``license_file``, ``inherited`` or ``none``). It also has ``directory_license`` and ``license_path`` from the
    nearest license file, which can be used to find conflicting headers.

    - An unrecognized license file, even an empty one, yields ``NOASSERTION`` and overrides those in parent directories.
    - Null text is treated as empty. Files with a null ``repo`` or ``path`` neither inherit nor propagate a license.
    - Empty and ``.`` path segments are skipped. Duplicate rows are preserved; other columns are ignored.
    """
    templates = (
        build_default_templates(files.sparkSession) if templates is None else templates
    )
    scanned_files = materialize(
        _with_file_match(materialize(_index_files(files)), templates, min_similarity)
    )
    effective_match = coalesce("match", "above.match")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("match").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    return join_lookup(
        scanned_files,
        materialize(_find_nearest_license_files(scanned_files)),
        ["repo", "directory"],
        "left",
    ).select(
        "doc_id",
        "repo",
        "path",
        effective_match["license"].alias("license"),
        F.round(1 - effective_match["distance"], 6).alias("similarity"),
        origin.alias("origin"),
        col("above.match.license").alias("directory_license"),
        col("above.path").alias("license_path"),
    )


def _index_files(files: DataFrame) -> DataFrame:
    """Return each file with a unique ID, its ``directory`` as an array of path segments and the ``passages`` to score."""
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(
        substring_index("path", "/", -1).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    text = coalesce("text", lit(""))
    return files.select(
        monotonically_increasing_id().alias("file"),
        "doc_id",
        "repo",
        "path",
        F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("directory"),
        is_license_file.alias("is_license_file"),
        when(
            is_license_file | text.rlike(NOTICE_KEYWORD_PATTERN),
            _extract_passages(text, is_license_file),
        ).alias("passages"),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate passages. Those sharing a ``notice`` are spans of one statement; only their best match is used."""

    def build_passage(
        kind: str,
        content: Column,
        notice_key: Column,
        is_declaration: Column,
        is_choice: Column,
    ) -> Column:
        fields = {
            "notice": xxhash64(notice_key),
            "text": content,
            "declares": is_declaration,
            "is_choice": is_choice,
        }
        return struct(
            lit(kind).alias("kind"),
            *[value.alias(name) for name, value in fields.items()],
        )

    def has_notice_keyword(span: Column) -> Column:
        return span.rlike(NOTICE_KEYWORD_PATTERN)

    def extract_block_passages(block: Column, block_index: Column) -> Column:
        """Split a block into passages. One-line declarations also get their own notice so nearby matches cannot mask them."""
        all_spans = concat(
            extract_matches(block, _COMMENT_BLOCK_PATTERN),
            split(block, _PARAGRAPH_BREAK_PATTERN),
            split(block, "\n"),
        )
        spans = array_distinct(F.filter(all_spans, has_notice_keyword))
        sentences = array_distinct(extract_matches(block, _LICENSE_SENTENCE_PATTERN))
        return concat(
            transform(
                spans,
                lambda span: build_passage(
                    "prose",
                    span,
                    block_index,
                    span.rlike(DECLARATION_PATTERN),
                    false_lit,
                ),
            ),
            transform(
                sentences,
                lambda line: build_passage(
                    "prose", line, line, line.rlike(DECLARATION_PATTERN), false_lit
                ),
            ),
        )

    def extract_spdx_passages(expression: Column) -> Column:
        names = array_distinct(
            extract_matches(
                regexp_replace(expression, _SPDX_MODIFIER_PATTERN, " "), r"\w[-.:\w]*+"
            )
        )
        is_choice = ~expression.rlike(r"(?i)\sAND\s")
        return bind_once(
            is_choice,
            lambda choice: transform(
                names,
                lambda name: build_passage("identifier", name, name, true_lit, choice),
            ),
        )

    true_lit = lit(True)
    false_lit = lit(False)
    prose = regexp_replace(text, _SPDX_TAG_PATTERN, "")
    headings = [
        regexp_extract(prose, rf"\A(?:{_PARAGRAPH_PATTERN}){{{num_paragraphs}}}", 0)
        for num_paragraphs in (1, 2)
    ]
    file_passages = array(
        build_passage("file", prose, true_lit, true_lit, false_lit),
        *[build_passage("heading", h, true_lit, true_lit, false_lit) for h in headings],
    )
    block_passages = flatten(
        transform(
            array_distinct(
                F.filter(split(prose, _BLANK_LINE_PATTERN), has_notice_keyword)
            ),
            extract_block_passages,
        )
    )
    tags = array_join(
        array_distinct(regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1)), " AND "
    )
    restrictions = F.slice(extract_matches(text, RESTRICTION_PATTERN), 1, 1)
    return concat(
        when(
            is_license_file & (prose.rlike(r"\w") | ~tags.rlike(r"\w")), file_passages
        ).otherwise(block_passages),
        bind_once(tags, extract_spdx_passages),
        transform(
            restrictions,
            lambda phrase: build_passage(
                "identifier", phrase, phrase, true_lit, false_lit
            ),
        ),
    )


def _with_file_match(
    indexed_files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Aggregate each file's ``passages`` into a single ``match``. Files without passages bypass the shuffle."""
    files_without_passages = indexed_files.where(get("passages", 0).isNull()).drop(
        "passages"
    )
    passages = indexed_files.select(*files_without_passages.columns, inline("passages"))
    passages = passages.withColumn(
        "passage", struct("kind", sha2("text", 256).alias("digest"))
    )
    best_matches = materialize(
        _find_best_matches(
            passages.select("passage", "text").distinct(), templates, min_similarity
        )
    )
    unknown_match = when(
        col("declares"), _match_struct(lit(UNKNOWN_LICENSE), lit(True), lit(0.0))
    )

    match = col("match")
    grants_rights = ~col("match.reserves")
    license_names = sort_array(collect_set(when(grants_rights, match["license"])))
    separator = when(bool_and(when(grants_rights, col("is_choice"))), " OR ").otherwise(
        " AND "
    )
    expression = when(array_contains(license_names, UNKNOWN_LICENSE), UNKNOWN_LICENSE)
    expression = expression.otherwise(
        call_function("array_join", license_names, separator)
    )
    return (
        join_lookup(passages.drop("text"), best_matches, ["passage"], "left")
        .groupBy(*files_without_passages.columns, "notice")
        .agg(
            F.min(least(match, unknown_match)).alias("match"),
            bool_and("is_choice").alias("is_choice"),
        )
        .groupBy(*files_without_passages.columns)
        .agg(
            coalesce(
                F.max(when(grants_rights, match)).withField("license", expression),
                F.min(match),
            ).alias("match")
        )
        .unionByName(files_without_passages, allowMissingColumns=True)
    )


def _versions(text: Column) -> Column:
    """Extract explicit version numbers, falling back to all numbers in the text, and strip any trailing ``.0``."""
    explicit_versions = regexp_extract_all(
        text, lit(rf"(?i)(?:version|v\.?)\W{{0,12}}?({_NUMBER_PATTERN})"), 1
    )
    numbers = when(size(explicit_versions) > 0, explicit_versions).otherwise(
        extract_matches(text, _NUMBER_PATTERN)
    )
    return array_distinct(
        transform(numbers, lambda number: regexp_replace(number, r"(\.0)+\z", ""))
    )


def _terms(text: Column) -> Column:
    """Return each unigram and bigram as ``term`` with its log-scaled frequency ``tf``, excluding copyright holders."""

    def build_sorted_ngrams(words: Column) -> Column:
        bigrams = transform(
            indices(size(words) - 1), lambda i: concat_ws(" ", words[i], words[i + 1])
        )
        return sort_array(concat(words, bigrams))

    def compute_term_frequencies(terms: Column) -> Column:
        def build_entries(run_ends: Column) -> Column:
            def build_entry(run_end: Column, run_index: Column) -> Column:
                count = run_end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(
                    terms[run_end].alias("term"), (1 + log(count)).alias("tf")
                )

            return transform(run_ends, build_entry)

        return bind_once(
            F.filter(
                indices(size(terms)), lambda i: ~terms[i].eqNullSafe(get(terms, i + 1))
            ),
            build_entries,
        )

    words = F.filter(
        extract_matches(
            regexp_replace(lower(text), _COPYRIGHT_HOLDER_PATTERN, " "), _TOKEN_PATTERN
        ),
        lambda word: ~word.isin(_STOP_WORDS),
    )
    return bind_once(bind_once(words, build_sorted_ngrams), compute_term_frequencies)


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``passage``, omitting unmatched passages.

    IDF is computed over the templates only, so a result does not depend on which other files are scanned.
    """
    template = struct(
        "license",
        coalesce("grants", lit(True)).alias("grants"),
        (col("may_head") if "may_head" in templates.columns else lit(False)).alias(
            "may_head"
        ),
        get(_versions(col("text")), 0).alias("version"),
        xxhash64("text").alias("id"),
    )
    templates = (
        templates.dropna(subset=["license", "text"])
        .select(template.alias("template"), "text")
        .distinct()
    )
    max_idf = log(lit(1 + templates.count())) + 1
    tf_idf = col("tf") * col("idf")
    inverted_index = materialize(
        templates.select("template", inline(_terms(col("text"))))
        .withColumn(
            "idf", max_idf - log(1 + F.count("*").over(Window.partitionBy("term")))
        )
        .withColumn(
            "weight",
            tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template.*", "weight")).alias("postings"))
    )
    terms = passages.select("passage", inline(_terms(col("text"))))
    weighted_terms = join_lookup(terms, inverted_index, ["term"], "left").withColumn(
        "idf", coalesce("idf", max_idf)
    )
    shared_term = when(
        col("postings").isNotNull(), struct(tf_idf.alias("own_weight"), "postings")
    )
    kind = col("passage.kind")
    similarity = col("similarity")
    threshold = coalesce(
        *[when(kind == name, minimum) for name, minimum in MIN_SIMILARITY.items()],
        lit(min_similarity),
    )
    version_matches = col("version").isNull() | array_contains(
        "versions", col("version")
    )
    best = col("ranked")[0]
    runner_up = get("ranked", 1)
    return (
        weighted_terms.groupBy("passage")
        .agg(
            sqrt(F.sum(tf_idf * tf_idf)).alias("norm"),
            collect_list(shared_term).alias("shared"),
        )
        .select("passage", "norm", inline("shared"))
        .select(
            "passage",
            (col("own_weight") / col("norm")).alias("own_weight"),
            inline("postings"),
        )
        .groupBy("passage", "license", "grants", "may_head", "version", "id")
        .agg(F.round(F.sum(col("own_weight") * col("weight")), 6).alias("similarity"))
        .where(
            (similarity >= threshold - SIMILARITY_MARGIN)
            & ((kind != "heading") | col("may_head"))
        )
        .join(
            passages.select("passage", _versions(col("text")).alias("versions")),
            "passage",
        )
        .where(version_matches)
        .groupBy("passage", "license")
        .agg(F.max(struct("similarity", "license", "grants")).alias("found"))
        .groupBy("passage")
        .agg(sort_array(collect_list("found"), asc=False).alias("ranked"))
        .where(
            best["similarity"]
            >= greatest(threshold, runner_up["similarity"] + SIMILARITY_MARGIN)
        )
        .select(
            "passage",
            _match_struct(best["license"], best["grants"], best["similarity"]).alias(
                "match"
            ),
        )
    )


def _match_struct(license: Column, grants_rights: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts better matches first."""
    return struct(
        (~grants_rights).alias("reserves"),
        (1 - similarity).alias("distance"),
        license.alias("license"),
    )


def _find_nearest_license_files(scanned_files: DataFrame) -> DataFrame:
    """For each directory, return as ``above`` a license file from that directory or its nearest ancestor that has one."""
    directory_licenses = (
        scanned_files.where("is_license_file")
        .select(
            "repo",
            col("directory").alias("ancestor"),
            struct("match", "path").alias("above"),
        )
        .groupBy("repo", "ancestor")
        .agg(
            min_by(
                "above", struct(col("above.match.license") != UNKNOWN_LICENSE, "above")
            ).alias("above")
        )
    )
    ancestors = (
        scanned_files.select("repo", "directory")
        .distinct()
        .withColumn("depth", explode(indices(size("directory") + 1)))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    candidates = join_lookup(
        ancestors, materialize(directory_licenses), ["repo", "ancestor"]
    )
    return candidates.groupBy("repo", "directory").agg(
        max_by("above", "depth").alias("above")
    )
