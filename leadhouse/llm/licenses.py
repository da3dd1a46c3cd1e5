"""Detect the license of every file in a directory tree using only built-in Spark functions.

Headers, notices and license files are converted to sparse TF-IDF vectors of unigrams and bigrams, then assigned
the license of the template with the highest cosine similarity. A file that declares no license inherits from the
license file in its nearest ancestor directory. Passages and directories are deduplicated first, so a header or
repository that dominates the corpus costs no more to score or resolve than a rare one.

Plain-text headers have no delimiters. Legal keywords give only their approximate location, so windows of whole
lines and sentences around each keyword are compared with the templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.llm.corpus import (
    store,
    materialize_and_count,
    materialize_for_join,
    text_or_empty,
)
from leadhouse.llm.license_templates import TEMPLATES
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.shaping import literal_rows

MIN_SIMILARITY = 0.7
UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*+|\.(?:txt|md|rst|lesser))?\z"
# A passage must contain one of these keywords to be scored, unless it is an entire license file.
LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights reserved|released under|public domain"
_COMMENT_BLOCK = (
    r'(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z))'
    r"|(?m:(?:^[ \t]*+(?:#|//|--|;|%).*+\R?)++)"
)
_SENTENCE_BREAK = r"[.!?]\s|\R"
_PARAGRAPH_BREAK = r"\n[ \t\r]*+\n"
# The squared sublinear term frequency, (1 + ln n)^2, is less than this factor times n.
_SQUARED_WEIGHT_PER_OCCURRENCE = 1.5


def _extract_passages(
    text: Column, is_license_file: Column, legal_words: str
) -> Column:
    """Extract comment blocks, sentences and quoted license terms matching `legal_words` from anywhere in the text.

    Quoted license terms are consecutive paragraphs that all contain legal keywords, in more than one sentence
    overall. For license files, the matching paragraphs and the full text are also included.
    """

    def filter_by_keywords(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(legal_words))

    paragraphs = F.split(text, _PARAGRAPH_BREAK)
    masked_paragraphs = F.transform(
        paragraphs, lambda part: F.when(part.rlike(legal_words), part).otherwise("\n\n")
    )
    sections = F.split(F.array_join(masked_paragraphs, " "), _PARAGRAPH_BREAK)
    parts = F.concat(
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK), 0),
        F.split(text, _SENTENCE_BREAK),
        F.filter(
            sections,
            lambda section: F.size(
                filter_by_keywords(F.split(section, _SENTENCE_BREAK))
            )
            > 1,
        ),
        F.when(is_license_file, paragraphs).otherwise(F.array()),
    )
    return F.array_union(
        F.when(text.rlike(legal_words), filter_by_keywords(parts)).otherwise(F.array()),
        F.when(is_license_file, F.array(text)).otherwise(F.array()),
    )


def _words(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[0-9]++(?:\.[0-9]++)*+|\p{L}++"), 0)


def _extract_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per unigram and bigram in `text`, with the `keys` columns and the hashed `term`."""
    bigram_args = "slice(words, 2, size(words)), (word, next) -> if(next IS NULL, NULL, xxhash64(word, next))"
    terms_expr = f"concat(transform(words, word -> xxhash64(word)), zip_with(words, {bigram_args}))"
    return (
        texts.select(*keys, _words("text").alias("words"))
        .selectExpr(*keys, f"explode({terms_expr}) AS term")
        .where("term IS NOT NULL")
    )


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each `term` in `text`, grouped by `key`."""
    return (
        _extract_terms(texts, key)
        .groupBy(key, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit count: texts explode into many rows, so input size must not set parallelism."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _compute_known_term_surplus(
    sentences: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Flag sentences with a term in the template vocabulary (`known`) and compute their `surplus` of such terms.

    A cosine similarity of s requires known terms to make up at least s^2 of the squared weight. This overestimates
    their weight, assuming a known bigram across each sentence break, and counts an unknown term only at its first
    occurrence in the text. A window with a negative total surplus therefore cannot match.
    """
    min_known_fraction = max(min_similarity, 0) ** 2
    gain = _SQUARED_WEIGHT_PER_OCCURRENCE * (1 - min_known_fraction)
    vocabulary = materialize_for_join(
        _extract_terms(templates).distinct().withColumn("known", F.lit(True))
    )
    return (
        _extract_terms(sentences, "statement", "place")
        .join(vocabulary, "term", "left")
        .groupBy("statement", "term", "known", F.when(F.col("known"), F.col("place")))
        .agg(F.min("place").alias("place"), F.count("*").alias("count"))
        .withColumn(
            "surplus",
            F.when(F.col("known"), gain * F.col("count")).otherwise(
                -min_known_fraction
            ),
        )
        .groupBy("statement", "place")
        .agg(F.max("known").alias("known"), (gain + F.sum("surplus")).alias("surplus"))
    )


def _build_candidate_windows(
    texts: DataFrame, templates: DataFrame, min_similarity: float, legal_words: str
) -> DataFrame:
    """Return, per `statement`, the `text` of each window of lines or sentences that has a keyword and could match.

    A window may be twice as long as the longest template, to allow for names and edits. It cannot start or end on
    a sentence with neither template terms nor legal keywords, since that only lowers the cosine similarity.
    """
    max_span = 2 * (templates.agg(F.max(F.size(_words("text")))).first()[0] or 0)
    statement_window = Window.partitionBy("statement")
    position_window = statement_window.orderBy("place")
    sentences = store(
        _repartition_by_key(texts.distinct(), "statement")
        .select(
            "statement",
            F.posexplode(F.split("text", _SENTENCE_BREAK)).alias("nth", "text"),
        )
        .withColumns(
            {
                "size": F.size(_words("text")),
                "legal": F.col("text").rlike(legal_words).cast("int"),
            }
        )
        .where("size > 0")
        .withColumn(
            "place", F.sum("size").over(statement_window.orderBy("nth")) - F.col("size")
        )
        .withColumn(
            "near",
            F.max("legal").over(position_window.rangeBetween(-max_span, max_span)),
        )
        .where("near = 1")
        .select("statement", "place", "text", "legal")
    )
    sentences = _repartition_by_key(sentences, "statement")

    def build_window_text(last_sentence: Column, index: Column) -> Column:
        has_legal_word = last_sentence["legal_sum"] > F.col("legal_sum") - F.col(
            "legal"
        )
        could_match = last_sentence["surplus_sum"] >= F.col("surplus_sum") - F.col(
            "surplus"
        )
        window_text = F.array_join(F.slice("onward", 1, index + 1)["text"], " ")
        return F.when(
            (index > 0) & has_legal_word & could_match & last_sentence["may_border"],
            window_text,
        )

    lookahead = F.collect_list(
        F.struct("text", "may_border", "legal_sum", "surplus_sum")
    )
    return (
        sentences.hint("merge")
        .join(
            _compute_known_term_surplus(sentences, templates, min_similarity),
            ["statement", "place"],
        )
        .withColumns(
            {
                f"{name}_sum": F.sum(name).over(position_window)
                for name in ("legal", "surplus")
            }
        )
        .withColumn("may_border", F.expr("known OR legal = 1"))
        .withColumn("onward", lookahead.over(position_window.rangeBetween(0, max_span)))
        .where("may_border")
        .select(
            "statement",
            F.explode(F.transform("onward", build_window_text)).alias("text"),
        )
        .where("text IS NOT NULL")
    )


def _match_best_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `template` and its `match` (evidence, similarity, license) for each matching `passage`.

    IDF is computed over the templates, and out-of-vocabulary terms lower the similarity to every template.
    Passages are deduplicated and repartitioned first. All later aggregations group within a passage, so their
    terms need no further shuffle.
    """
    templates = templates.select(
        F.xxhash64("license", "text").alias("template"), "license", "text"
    ).dropna()
    templates, template_count = materialize_and_count(templates.distinct())
    template_terms = store(_term_frequencies(templates, "template"))
    doc_frequencies = materialize_for_join(
        template_terms.groupBy("term").agg(F.count("*").alias("holders"))
    )
    tf_idf = F.col("tf") * (
        1 + F.log((1 + template_count) / (1 + F.coalesce("holders", F.lit(0))))
    )
    squared_norm = F.sum(F.pow("weight", 2))

    weighted_terms = template_terms.join(doc_frequencies, "term").withColumn(
        "weight", tf_idf
    )
    norms = weighted_terms.groupBy("template").agg(F.sqrt(squared_norm).alias("length"))
    unit_vectors = materialize_for_join(
        weighted_terms.join(norms, "template").selectExpr(
            "template", "term", "weight / length AS template_weight"
        )
    )
    return (
        _term_frequencies(
            _repartition_by_key(passages.distinct(), "passage"), "passage"
        )
        .join(doc_frequencies, "term", "left")
        .withColumn("weight", tf_idf)
        .withColumn("length", F.sqrt(squared_norm.over(Window.partitionBy("passage"))))
        .join(unit_vectors, "term")
        .groupBy("passage", "template")
        .agg(
            F.expr("sum(weight * template_weight) AS evidence"),
            F.max("length").alias("length"),
        )
        .withColumns(
            {
                "similarity": F.expr("round(evidence / length, 6)"),
                "evidence": F.round("evidence", 6),
            }
        )
        .where(F.col("similarity") >= min_similarity)
        .join(templates.select("template", "license"), "template")
        .groupBy("passage")
        .agg(F.expr("max(struct(similarity, license, evidence, template)) AS best"))
        .select("passage", "best.*")
        .selectExpr(
            "passage", "template", "struct(evidence, similarity, license) AS match"
        )
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the closest license file in or above each `directory` as `nearest`, omitting directories with none."""
    license_files = (
        files.where("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max(F.struct("match", "path")).alias("file"))
    )
    segments = F.split("directory", "/")
    ancestors = F.transform(
        segments,
        lambda _, depth: F.array_join(
            F.array_append(F.slice(segments, 1, depth), ""), "/"
        ),
    )
    directory_ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        lookup_join(directory_ancestors, license_files, "ancestor", how="inner")
        .groupBy("directory")
        .agg(F.max_by("file", F.length("ancestor")).alias("nearest"))
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
    legal_words: str = LEGAL_WORDS,
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `similarity`, `origin` and `stated_in` for each input row.

    `files` must have `doc_id`, `path` and `text` columns. Paths are `/`-separated and start with the repository.
    `templates` has `license` and `text` columns and defaults to the common licenses. Passages that match the
    `legal_words` regex are scored both alone and with their surrounding lines, so the regex must match every
    custom template.

    `origin` is "header", "license_file" or "inherited", and `stated_in` is the path of the file that declares the
    license. All four license columns are null if no license is found. A license file that matches no template is
    reported as `UNRECOGNIZED` and still overrides license files in parent directories.

    If a file or directory has several matches, the one with the highest matching weight is used, so a full license
    text takes precedence over an incidental notice. Ties go to the higher cosine similarity, then to the name that
    sorts last. Null or empty texts declare no license, and null paths inherit none. Texts of any length are
    searched in full. Duplicate rows are preserved, other columns are ignored regardless of name, and empty input
    produces an empty result.
    """
    if templates is None:
        templates = literal_rows(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    path = files["path"].cast("string")
    is_license_file = F.coalesce(path.rlike(LICENSE_FILE), F.lit(False))
    scanned = store(
        files.select(
            "doc_id",
            path.alias("path"),
            F.regexp_extract(path, "(?s)^.*/", 0).alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_passages(text_or_empty(files), is_license_file, legal_words).alias(
                "passages"
            ),
            F.when(text_or_empty(files).rlike(legal_words), text_or_empty(files)).alias(
                "text"
            ),
        )
    )
    # Files with identical passages and legal text share a `statement` key, so they are classified once.
    has_candidates = (F.size("passages") > 0) | F.col("text").isNotNull()
    scanned = scanned.withColumn(
        "statement",
        F.when(has_candidates, F.md5(F.to_json(F.struct("passages", "text")))),
    )
    legal_texts = scanned.where("text IS NOT NULL").select("statement", "text")
    windows = store(
        _build_candidate_windows(legal_texts, templates, min_similarity, legal_words)
    )
    candidates = (
        scanned.selectExpr(
            "statement", "explode(passages) AS text", "true AS delimited"
        )
        .union(windows.selectExpr("statement", "text", "false"))
        .withColumn("passage", F.md5("text"))
    )
    matches = _match_best_templates(
        candidates.select("passage", "text"), templates, min_similarity
    )
    # Prefer delimited passages for each template. Rank windows by similarity, as unrelated words inflate their weight.
    rank_key = F.expr(
        "struct(delimited, if(delimited, match.evidence, match.similarity), match)"
    )
    best_matches = (
        lookup_join(
            candidates.select("statement", "passage", "delimited").distinct(),
            matches,
            "passage",
            how="inner",
        )
        .groupBy("statement", "template")
        .agg(F.max_by("match", rank_key).alias("match"))
        .groupBy("statement")
        .agg(F.max("match").alias("match"))
    )
    scanned = scanned.drop("passages", "text")
    classified = lookup_join(
        scanned.where("statement IS NOT NULL"), best_matches, "statement"
    )
    classified = store(
        classified.unionByName(
            scanned.where("statement IS NULL"), allowMissingColumns=True
        )
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("match").isNotNull(), "header")
        .when(F.col("nearest").isNotNull(), "inherited")
    )
    source = F.when(origin != "inherited", F.struct("match", "path")).otherwise(
        F.col("nearest")
    )
    return lookup_join(
        classified, _find_nearest_license_files(classified), "directory"
    ).select(
        "doc_id",
        "path",
        F.when(
            origin.isNotNull(),
            F.coalesce(source["match"]["license"], F.lit(UNRECOGNIZED)),
        ).alias("license"),
        source["match"]["similarity"].alias("similarity"),
        origin.alias("origin"),
        source["path"].alias("stated_in"),
    )
