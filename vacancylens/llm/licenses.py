"""Which licence covers each file of a tree, by built-in functions only.

Headers and licence files are matched to templates by ``license_matching``. A file that states no licence inherits that
of the licence file in its nearest ancestor directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    split,
    unhex,
    when,
)

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.llm.documents import sanitized_text
from vacancylens.llm.license_matching import TemplateIndex
from vacancylens.llm.license_templates import load_builtin_templates
from vacancylens.sources.scratch import staged

MIN_SIMILARITY = 0.6

LICENSE_FILE_PATTERN = r"(?i)(\A|/)((un)?licen[sc]e|copying|copyright)([-_][^/.]*+(\.\d)?|\.lesser)?(\.(txt|md|rst))?\z"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``(path, license, similarity, stated_in)`` for each ``(path, text)`` row; ``stated_in`` is a file's path.

    Paths use slashes and should begin with their repository's name. ``templates`` has ``(license, text)`` rows and
    defaults to the built-in ones. Every line is read, comment or not, in time linear in the file's length, and copies
    are scored once. Of several matching passages, or licence files in one directory, the one that matches the most
    template text wins, and any licence beats a mere reservation of rights. Ties go to the greater similarity, then to
    the greater licence name. A bare name such as "MIT" counts only in a licence file.

    The three results are null if neither the file nor an ancestor states a recognised licence. A null or empty text
    states none, and a null path inherits none. Repeated paths each get a row, judged on their own text. No rows give
    no rows, and other columns are ignored.
    """
    index = TemplateIndex.of(
        load_builtin_templates(files.sparkSession) if templates is None else templates,
        min_similarity,
    )
    texts = files.select(
        col("path").cast("string"),
        sanitized_text(),
        monotonically_increasing_id().alias("row_no"),
    )
    is_license_file = col("is_license_file")
    listed = staged(
        texts.withColumn(
            "is_license_file", col("path").rlike(LICENSE_FILE_PATTERN).eqNullSafe(True)
        )
        .withColumn("candidates", when(~is_license_file, index.candidates(col("text"))))
        .withColumn(
            "text", when(is_license_file | col("candidates").isNotNull(), col("text"))
        )
        .withColumn(
            "key", unhex(sha2(concat(is_license_file.cast("string"), "text"), 256))
        )
    )
    scored = listed.filter(col("key").isNotNull())
    distinct = staged(scored.drop("row_no", "path").dropDuplicates(["key"]))
    matches = staged(index.best_matches(distinct))
    matched = join_sized_lookup(
        scored.select("row_no", "path", "key"), matches, ["key"], matches.count()
    )
    stated = staged(
        matched.select(
            "row_no", col("match").withField("stated_in", col("path")).alias("own")
        )
    )

    placed = listed.select(
        "row_no", "path", _directory_parts(col("path")).alias("directory")
    )
    inherited = staged(
        _find_nearest_license_files(placed.select("directory").distinct(), stated)
    )
    covered = join_sized_lookup(
        placed, inherited, ["directory"], inherited.count(), "left"
    ).join(stated, "row_no", "left")
    found = coalesce("own", "inherited")
    return covered.select(
        "path",
        *(found[name].alias(name) for name in ("license", "similarity", "stated_in"))
    )


def _directory_parts(path: Column) -> Column:
    """The names of the directories that lead to a file."""
    names = array_remove(split(path, "/"), "")
    return F.slice(names, 1, greatest(size(names) - 1, lit(0)))


def _find_nearest_license_files(directories: DataFrame, stated: DataFrame) -> DataFrame:
    """``(directory, inherited)``, from one join of each directory's ancestors, itself included, with licence files."""
    licensed = (
        stated.filter(col("own.stated_in").rlike(LICENSE_FILE_PATTERN))
        .groupBy(_directory_parts(col("own.stated_in")).alias("ancestor"))
        .agg(F.max("own").alias("finding"))
    )
    ancestors = directories.withColumn(
        "depth", explode(sequence(lit(0), array_size("directory")))
    )
    ancestors = ancestors.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    found = join_sized_lookup(ancestors, licensed, ["ancestor"], licensed.count())
    return found.groupBy("directory").agg(max_by("finding", "depth").alias("inherited"))
