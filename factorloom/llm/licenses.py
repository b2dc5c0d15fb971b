"""Resolve the license of every file in a tree, either declared directly or inherited from the nearest license file.

The texts are matched against templates in a single pass. After that, only paths and license names are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from factorloom.llm.frames import valid_utf8_text, salted_join, save, with_arrow_column
from factorloom.llm.license_notices import DECLARED_LICENSES_TYPE, LicenseDetector
from factorloom.llm.license_templates import TEMPLATES, UNRECOGNIZED, load_full_texts
from factorloom.scratch import scratch_scope

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)
_SPDX_TAG = "SPDX-License-Identifier:"
# Matches a tag's value. Enough of a comma- or slash-separated list is captured for it to fail validation.
_SPDX_VALUE_PATTERN = r"[\w.+:() \t-]*+(?:[,/]\s*\w)?"
_SPDX_OPERAND_PATTERN = r"\(*+[A-Za-z0-9][\w.+:-]*+\)*+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    texts: Mapping[str, str] | None = None,
    min_cosine: float = 0.6,
    min_text_cosine: float = 0.75,
) -> DataFrame:
    """Map each ``(doc_id, path, text)`` row to ``(doc_id, path, license, cosine, inherited_from)``.

    A file's declared license comes from the first rule that applies. Multiple licenses are joined with ``AND``.

    1. SPDX tags. Their expressions are used as written, and ``cosine`` is NULL.
    2. A whole-file similarity of at least ``min_text_cosine`` to one of the full ``texts`` (the bundled ones by
       default), provided the file has no additional terms.
    3. Any lines, sentences or paragraphs with a similarity of at least ``min_cosine`` to one of the ``templates`` and
       the same names, versions and negations. "All rights reserved" only counts if nothing else is declared.

    Ambiguous cases never resolve to a license. ``NOASSERTION`` is returned for a malformed tag, a notice of another
    version or variant, a negated notice, any other "licensed under" claim, and a license file that is unrecognized or
    has a sentence not covered by its licenses' templates.

    A file that declares nothing inherits from the nearest enclosing directory with license files, starting at its own.
    ``inherited_from`` holds that directory (an empty string for the root). If there is none, ``license`` is NULL.

    NULL text is treated as empty, a file with a NULL path inherits nothing, and empty input returns no rows. Each row
    is evaluated on its own text and path, regardless of its ID. Ties go to the name that sorts last, and other columns
    are ignored. A worker needs memory of about 30 times the size of the longest text.
    """
    if min(min_cosine, min_text_cosine) <= 0:
        raise ValueError("The least cosines must be positive")
    detector = LicenseDetector(
        templates,
        load_full_texts() if texts is None else texts,
        min_cosine,
        min_text_cosine,
    )
    is_license_file = expr(
        f"coalesce(path RLIKE r'{_LICENSE_FILE_PATTERN}', false) AS license_file"
    )
    df = files.select("doc_id", "path", valid_utf8_text(), is_license_file)
    dir_parts_sql = "filter(slice(split(path, '/'), 1, regexp_count(path, '/')), step -> step NOT IN ('', '.'))"
    detected = with_arrow_column(
        df,
        "stated",
        DECLARED_LICENSES_TYPE,
        detector.read,
        struct("text", "license_file"),
    ).selectExpr(
        "* EXCEPT (text)",
        f"array_join({dir_parts_sql}, '/') AS directory",
        f"{_spdx_tags_sql()} AS tags",
    )
    with scratch_scope() as keep:
        declared = save(
            detected.selectExpr(
                "* EXCEPT (stated, tags)",
                f"{_spdx_conjunction_sql('if(size(tags) > 0, tags, stated.names)')} AS own",
                "if(size(tags) > 0, NULL, stated.cosine) AS cosine",
            )
        )
        return keep(
            salted_join(
                declared, save(_find_nearest_licenses(declared)), ["directory"], "left"
            ).selectExpr(
                "doc_id",
                "path",
                "coalesce(own, nearest.license) AS license",
                "if(own IS NULL, nearest.cosine, cosine) AS cosine",
                "if(own IS NULL, nearest.ancestor, NULL) AS inherited_from",
            )
        )


def _spdx_tags_sql() -> str:
    """Build SQL that extracts the distinct SPDX expressions in ``text``, normalizing whitespace and operator case."""
    raw_tags = f"if(contains(text, '{_SPDX_TAG}'), regexp_extract_all(text, r'{_SPDX_TAG}({_SPDX_VALUE_PATTERN})'), array())"
    normalized = r"regexp_replace(regexp_replace(btrim(tag, ' \t-.'), r'\s+', ' '), r'(?<=\() | (?=\))', '')"
    for operator in ("AND", "OR", "WITH"):
        normalized = f"replace({normalized}, ' {operator.lower()} ', ' {operator} ')"
    well_formed = rf"""tag RLIKE r'^{_SPDX_OPERAND_PATTERN}(?: (?:AND|OR|WITH) {_SPDX_OPERAND_PATTERN})*+$'
        AND regexp_count(tag, r'\(') = regexp_count(tag, r'\)')"""
    validated = f"transform(transform({raw_tags}, tag -> {normalized}), tag -> if({well_formed}, tag, '{UNRECOGNIZED}'))"
    return f"array_distinct({validated})"


def _spdx_conjunction_sql(names: str) -> str:
    """Build SQL that joins the ``names`` array with ``AND``, or evaluates to NULL if it is empty."""
    operand = f"if(size({names}) > 1 AND contains(name, ' OR '), concat('(', name, ')'), name)"
    return f"nullif(array_join(transform(sort_array({names}), name -> {operand}), ' AND '), '')"


def _find_nearest_licenses(files: DataFrame) -> DataFrame:
    """Return the location and license of the ``nearest`` license files for each ``directory`` with any in or above it."""
    by_directory = files.filter("license_file").groupBy(
        col("directory").alias("ancestor")
    )
    licensed_dirs = by_directory.agg(
        collect_set("own").alias("names"), F.min("cosine").alias("cosine")
    )
    licensed_dirs = licensed_dirs.selectExpr(
        "ancestor", f"{_spdx_conjunction_sql('names')} AS license", "cosine"
    )
    ancestors_sql = "transform(sequence(0, size(split(directory, '/'))), depth -> substring_index(directory, '/', depth))"
    directories = save(files.select("directory").dropna().distinct())
    ancestors = directories.selectExpr(
        "directory", f"posexplode({ancestors_sql}) AS (depth, ancestor)"
    )
    nearest = expr("max_by(struct(ancestor, license, cosine), depth) AS nearest")
    return (
        salted_join(ancestors, save(licensed_dirs), ["ancestor"])
        .groupBy("directory")
        .agg(nearest)
    )
