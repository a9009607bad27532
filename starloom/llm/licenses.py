"""License detection for the files in a directory tree. No Python code runs on executors.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed with a join on terms. A file with no declaration inherits from the license file in its
nearest enclosing folder, found by joining each folder's ancestors to the folders that have one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import let, text_or_empty
from starloom.llm.license_texts import NO_GRANT, built_in_templates
from starloom.operators.lookup import lookup
from starloom.operators.rows import first_per_key, repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

MIN_SIMILARITY = 0.75
UNRECOGNISED = "NOASSERTION"
# Keeps the template terms small enough to broadcast safely.
MAX_TEMPLATE_TERMS = 2_000_000

_LICENSE_FILE = (
    r"^(\w+-)?((un)?licen[cs]e|copying|copyright)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# A word, or a version number without a trailing ".0".
_TERM = r"(\p{L}+|\d++(?:\.[1-9]\d*+)*+)(?:\.0\b)?"
# The first version number in a text, either in prose or in an identifier such as gpl-2.0.
_STATED_VERSION = (
    r"(?:version[\s#*/]*+|v\.?\s*+|\p{L}-(?=\d\.\d))(\d(?:\.[1-9])?)(?:\.0)?(?!\d)"
)
# Passage kinds. Lower values take precedence when ranking a file's matches.
_TITLE, _STATEMENT, _CITATION = range(3)
_TITLE_PARAGRAPHS = 2
# Shorter words, such as "by" and "nd" in an identifier, can match ordinary text by chance.
_LONG_WORD = 5
# Upper bound on the ratio of a term's squared tf to its count.
_MAX_SQUARE_PER_USE = 4 / math.e

# A referenced name ends at the word "license" or the end of its clause, plus any trailing version.
_CLAUSE_END = (
    r"[;:!?()\]<>]|[.,]\s|\s[-–—]+\s|$|\s(?:and|are|as|at|because|but|by|except|for|from|in|is|or"
    r"|see|since|so|that|to|under|unless|uses|which|with)\s"
)
_VERSION = r"(?:\s*\([^()]*\))?[\s,(#*/]*(?:version[\s#*/]*)?\d(?:\.\d+)?\b"
_NAME = rf"(?s)(.*?(?:\blicen[cs]ed?\b|(?={_CLAUSE_END}))(?:{_VERSION})?)"
_TITLE_NAME = rf"^\W*+{_NAME}"
# Any name is accepted after a grant phrase. After a weaker lead-in it must contain "license".
_GRANT = (
    r"(?:licen[cs]ed|released|distributed|published|provided|available)\W+under\b"
    r"|licen[cs]e(?:-identifier)?:"
)
_LEAD = r"\b(?:under|uses|(?:governed|covered)\W+by|subject\W+to)\b"
# Every license reference contains a word with one of these prefixes.
_REFERENCE_STEMS = {"licen", "under"}
_COPULA = r"\b(?:is|are)\s(?!\s*(?:not?|never)\b)"
_NEGATION = (
    rf"(?:not|n['’]t|\bnever|\bnor|\bno\W+longer)\s+(?:\w+\s+){{0,2}}?{_LEAD}{_NAME}"
)
_SPDX_EXPRESSION = r"spdx-license-identifier:([^\n]*)"
_SPDX_OPERATOR = r"\s(?:and|or)\s|\swith\s++\S+"
# Stop words in or around a name that do not distinguish between licenses.
_FILLER = (
    r"\b(?:terms\W+and\W+conditions|permissive|liberal|standard|open\W+source|osi\W+approved"
    r"|(?:new|simplified)(?!\W+bsd)|either|as\W+published\W+by\W+the\W+free\W+software\W+foundation"
    r")\b|v\.?\s*(?=\d)"
)


@materialized
def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file, given rows of `doc_id`, `path` and `text`.

    Returns `license`, `similarity`, `origin` and `declared_in` per row, along with `licenses`, a
    sorted array of `license` and all other licenses that the declaring file references.

    `templates` has `license` and `text` columns, with any number of rows per license; the built-in
    templates cover common notices and short licenses. The full text is searched for headers,
    regardless of length. A file's match with the highest dot product is selected, and any grant
    takes precedence over "All rights reserved". If a folder has several license files, the one with
    the highest similarity is used. Ties are broken by license name, then by path.

    A license name referenced in a notice is also matched in isolation, so surrounding words do not
    affect it. Such a match is used only if no full sentence, line or paragraph matches a grant. A
    license file's title takes precedence over the rest of it. Negated references, templates whose
    version differs from the passage's, and single words or numbers do not match. Except for
    references, a passage must also share a word of five or more letters with the template.

    `origin` is `own`, `inherited` or `none`, and `declared_in` is the path of the declaring file. A
    license file that matches no template is `NOASSERTION` and overrides those in ancestor folders.
    Null and empty texts declare no license, and files with a null path are excluded from
    inheritance in both directions. Duplicate rows are preserved.
    """
    templates = (
        built_in_templates(files.sparkSession) if templates is None else templates
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    filename = F.try_element_at(path_parts, F.lit(-1))
    depth = F.greatest(F.size(path_parts) - 1, F.lit(0))
    texts = files.select(
        F.struct(
            "doc_id", "path", F.xxhash64(text_or_empty()).alias("text_hash")
        ).alias("file"),
        F.slice(path_parts, 1, depth).alias("folder"),
        F.ifnull(F.lower(filename).rlike(_LICENSE_FILE), F.lit(False)).alias(
            "is_license_file"
        ),
        text_or_empty().alias("text"),
    )
    index = _TemplateIndex.of(templates, min_similarity)
    matches = materialize(
        _best_matches(
            _extract_passages(repartition_if_single_split(texts), index), index
        )
    )
    fallback_match = F.struct(
        F.lit(UNRECOGNISED).alias("license"),
        F.lit(0.0).alias("similarity"),
        F.lit([UNRECOGNISED]).alias("licenses"),
    )
    own_license = F.coalesce("match", F.when(F.col("declares"), fallback_match))
    file_licenses = materialize(
        texts.withColumn(
            "declares", F.col("is_license_file") & F.col("text").rlike(r"\S")
        )
        .drop("text")
        .join(matches, "file", "left")
        .withColumn("own", own_license.withField("declared_in", F.col("file.path")))
    )

    origin = (
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("above"), "inherited")
        .otherwise("none")
    )
    return (
        lookup(
            file_licenses, materialize(_nearest_declarations(file_licenses)), "folder"
        )
        .withColumns({"found": F.coalesce("own", "above"), "origin": origin})
        .select("file.doc_id", "file.path", "found.*", "origin")
    )


def _extract_license_references(text: Column) -> Column:
    """Extract the license names referenced in lowercase text, without the surrounding words."""

    def extract_references(cleaned_text: Column) -> Column:
        def extract_names_after(prefix: str) -> Column:
            return F.regexp_extract_all(cleaned_text, F.lit(f"(?:{prefix}){_NAME}"), 1)

        return F.concat(
            extract_names_after(_GRANT),
            F.filter(
                extract_names_after(_LEAD), lambda name: name.rlike(r"\blicen[cs]e\b")
            ),
            F.filter(
                extract_names_after(_COPULA), lambda name: name.rlike(r"\blicen[cs]ed$")
            ),
            F.split(
                F.regexp_extract(cleaned_text, _SPDX_EXPRESSION, 1), _SPDX_OPERATOR
            ),
            F.regexp_extract_all(cleaned_text, F.lit(r"all\W+rights\W+reserved"), 0),
        )

    return let(F.regexp_replace(text, _FILLER, " "), extract_references)


def _extract_passages(texts: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return each candidate `passage`, its `kind`, and the `version` from it or its file's title.

    Statements are the sentences, lines and paragraphs with a key term, plus their combined text.
    """
    is_license_file = F.col("is_license_file")

    def tag_passages(passages: Column, kind: int, file_version: Column) -> Column:
        def tag_passage(passage: Column) -> Column:
            version = F.coalesce(_extract_version(passage), file_version).alias(
                "version"
            )
            return F.struct(
                passage.alias("passage"), F.lit(kind).alias("kind"), version
            )

        return F.transform(F.array_distinct(passages), tag_passage)

    def extract_candidates(text: Column) -> Column:
        paragraphs, lines, sentences = (
            F.filter(F.split(text, delimiter), index.has_key_term)
            for delimiter in (r"\n\s*\n", r"\n", r"\.\s|\n")
        )
        combined_text = F.when(is_license_file, text).otherwise(
            F.array_join(paragraphs, "\n")
        )
        headings = F.slice(
            paragraphs, 1, F.when(is_license_file, _TITLE_PARAGRAPHS).otherwise(0)
        )
        titles = F.transform(
            headings, lambda heading: F.regexp_extract(heading, _TITLE_NAME, 1)
        )
        by_kind = {
            _TITLE: F.filter(titles, lambda name: name.rlike(r"\d|licen[cs]e")),
            _STATEMENT: F.concat(F.array(combined_text), paragraphs, lines, sentences),
            _CITATION: F.flatten(
                F.transform(
                    F.array_union(paragraphs, lines), _extract_license_references
                )
            ),
        }
        return let(
            F.when(is_license_file, _extract_version(F.array_join(headings, " "))),
            lambda version: F.concat(
                *(tag_passages(by_kind[kind], kind, version) for kind in by_kind)
            ),
        )

    def extract_if_relevant(text: Column) -> Column:
        return F.when(
            index.has_key_term(text), let(_remove_negations(text), extract_candidates)
        )

    passages = texts.select("file", F.inline(let(F.lower("text"), extract_if_relevant)))
    return passages.filter(index.may_match(F.col("passage")))


def _remove_negations(text: Column) -> Column:
    return F.regexp_replace(text, _NEGATION, ";")


def _extract_version(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, _STATED_VERSION, 1), F.lit(""))


def _term_weights(text: Column) -> Column:
    """Return the distinct terms in lowercase text, each with a `tf` of 1 + ln(count)."""

    def compute_tf(terms: Column) -> Column:
        def index_if_run_end(term: Column, i: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)

        def build_entries(run_ends: Column) -> Column:
            def build_entry(run_end: Column, i: Column) -> Column:
                count = run_end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    terms[run_end].alias("term"), (1 + F.log(count)).alias("tf")
                )

            return F.transform(run_ends, build_entry)

        return let(F.array_compact(F.transform(terms, index_if_run_end)), build_entries)

    return let(F.sort_array(F.regexp_extract_all(text, F.lit(_TERM), 1)), compute_tf)


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index of templates. `terms` has each `term`'s `idf` and L2-normalized `postings`.

    IDF is computed over licenses, so a file's result does not depend on the other files. Terms
    absent from all templates get `top_idf`. No template can reach `min_similarity` without its key
    terms, so texts that have none are pruned (Bayardo, Ma and Srikant, "Scaling up all pairs
    similarity search", 2007). Key terms are a template's highest-weighted terms, favoring long ones
    because they are rare in other text. If that selection includes a short term, all of the
    template's long words are used instead.
    """

    terms: DataFrame
    top_idf: float
    is_key: dict[str, bool]
    min_similarity: float

    @classmethod
    def of(cls, templates: DataFrame, min_similarity: float) -> _TemplateIndex:
        """Build the index from templates with `license` and `text` columns."""
        text = _remove_negations(F.lower("text"))
        variant_cols = F.xxhash64("text").alias("variant"), _extract_version(
            text
        ).alias("stated")
        unique_templates = templates.select("license", "text").dropna().distinct()
        terms = materialize(
            unique_templates.select(
                "license", *variant_cols, F.inline(_term_weights(text))
            )
        )
        n_terms, n_licenses = terms.agg(
            F.count("*"), F.count_distinct("license")
        ).first()
        if n_terms > MAX_TEMPLATE_TERMS:
            raise ValueError(
                f"the templates have {n_terms} terms; {MAX_TEMPLATE_TERMS} fit"
            )
        doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
        weight = F.col("weight")
        template_window = Window.partitionBy("license", "variant")
        cumulative_window = template_window.orderBy(weight * F.length("term"), "term")
        postings = F.collect_list(
            F.struct("license", "variant", "stated", "weight", "is_long")
        )
        length = F.length("term")
        is_long = F.col("is_long")
        length_threshold = F.least(
            F.max(length).over(template_window), F.lit(_LONG_WORD)
        )
        is_high_weight = F.col("reach") >= min_similarity
        needs_short_term = F.bool_or(is_high_weight & ~is_long).over(template_window)
        terms = materialize(
            terms.withColumn("idf", F.log((n_licenses + 1) / doc_freq))
            .withColumn("weight", F.col("tf") * F.col("idf"))
            .withColumn(
                "weight", weight / F.sqrt(F.sum(weight * weight).over(template_window))
            )
            .withColumn(
                "reach",
                F.round(F.sqrt(F.sum(weight * weight).over(cumulative_window)), 6),
            )
            .withColumn("is_long", length >= length_threshold)
            .withColumn("is_key", is_long & (is_high_weight | needs_short_term))
            .groupBy("term", "idf")
            .agg(postings.alias("postings"), F.bool_or("is_key").alias("is_key"))
        )
        is_key = dict(terms.select("term", "is_key").collect())
        return cls(terms, math.log(n_licenses + 1), is_key, min_similarity)

    def has_key_term(self, text: Column) -> Column:
        """Check whether any word in lowercase text starts with the stem of a key term."""
        stems = {term[:_LONG_WORD] for term, is_key in self.is_key.items() if is_key}
        alternatives = "|".join(
            f"{first_char}(?:{'|'.join(term[1:] for term in terms)})"
            for first_char, terms in groupby(
                sorted(stems | _REFERENCE_STEMS), key=lambda term: term[0]
            )
        )
        return text.rlike(f"(?<![a-z])(?:{alternatives})")

    def may_match(self, passage: Column) -> Column:
        """Check whether a passage has enough template terms to possibly reach `min_similarity`."""
        min_ratio = self.min_similarity**2

        def can_reach_threshold(terms: Column) -> Column:
            def check_upper_bound(unknown_terms: Column) -> Column:
                max_weight = _MAX_SQUARE_PER_USE * (
                    F.size(terms) - F.size(unknown_terms)
                )
                return (max_weight > 0) & (
                    max_weight
                    >= min_ratio
                    * (max_weight + F.size(F.array_distinct(unknown_terms)))
                )

            return let(
                F.filter(terms, lambda term: ~term.isin(*self.is_key)),
                check_upper_bound,
            )

        return let(F.regexp_extract_all(passage, F.lit(_TERM), 1), can_reach_threshold)


def _best_matches(passages: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return the best `match` (`license`, `similarity`, `licenses`) for each matched `file`."""
    top_idf = index.top_idf
    metadata_cols = ("file", "kind", "version")
    # Row ids distinguish duplicate rows and are materialized before use.
    vectors = passages.withColumn("terms", _term_weights(F.col("passage"))).select(
        *metadata_cols,
        F.monotonically_increasing_id().alias("passage"),
        F.aggregate("terms.tf", F.lit(0.0), lambda acc, tf: acc + tf * tf).alias(
            "squares"
        ),
        "terms",
    )
    terms = materialize(vectors).select(
        *metadata_cols, "passage", "squares", F.inline("terms")
    )

    # Only template terms are shuffled. All others contribute to the norm with the maximum idf.
    tf, idf = F.col("tf"), F.col("idf")
    norm_correction = F.sum(tf * tf * (top_idf**2 - idf * idf)).over(
        Window.partitionBy("passage")
    )
    scored_matches = (
        terms.join(F.broadcast(index.terms.select("term", "idf")), "term")
        .withColumn("norm", F.sqrt(F.col("squares") * top_idf**2 - norm_correction))
        .join(F.broadcast(index.terms.select("term", F.inline("postings"))), "term")
        .filter("(version = stated) IS NOT FALSE")
        .groupBy("passage", "file", "kind", "norm", "license", "variant")
        .agg(
            F.round(F.sum(tf * idf * F.col("weight")), 9).alias("product"),
            F.count_if(~F.col("term").rlike(r"^\d")).alias("words"),
            F.bool_or("is_long").alias("has_long_word"),
        )
        .filter(f"IF(kind = {_CITATION}, words > 0, words > 1 AND has_long_word)")
        .withColumn("similarity", F.round(F.col("product") / F.col("norm"), 6))
        .filter(F.col("similarity") >= index.min_similarity)
    )
    match = F.struct("license", "similarity")
    is_grant = F.col("license") != NO_GRANT
    sort_key = F.struct(~is_grant, "kind", -F.col("product"), match)
    best_match = F.min_by(match, sort_key)
    referenced = F.collect_set(
        F.when(is_grant & (F.col("kind") == _CITATION), F.col("license"))
    )
    # A license text may reference other licenses without granting them.
    other_licenses = F.when(F.min_by("kind", sort_key) != _TITLE, referenced).otherwise(
        F.array()
    )
    licenses = F.sort_array(
        F.array_union(other_licenses, F.array(best_match["license"]))
    )
    per_passage = first_per_key(scored_matches, ["passage"], sort_key)
    return per_passage.groupBy("file").agg(
        best_match.withField("licenses", licenses).alias("match")
    )


def _nearest_declarations(rows: DataFrame) -> DataFrame:
    """Return the nearest declaration, as `above`, for each `folder` covered by a license file."""
    declarations = rows.filter("declares").select(
        F.col("folder").alias("ancestor"), "own"
    )
    folder_licenses = first_per_key(
        declarations, ["ancestor"], -F.col("own.similarity"), "own"
    )
    depths = F.sequence(F.lit(0), F.size("folder"))
    ancestor = F.explode(F.transform(depths, lambda depth: F.slice("folder", 1, depth)))
    folders = materialize(rows.select("folder").dropna().distinct()).withColumn(
        "ancestor", ancestor
    )
    ancestor_licenses = lookup(
        folders, folder_licenses, "ancestor", "inner", spread_by="folder"
    )
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("own", F.size("ancestor")).alias("above")
    )
