"""Read message templates from a directory of HTML files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

# File names end with the layout, followed by a language number for non-default languages.
_FILE_NAME_PATTERN = r"^((?:.*_)?(?!lang\d+\.)([^_]+)(?:_lang(\d+))?)\.html$"


def read_templates(spark: SparkSession, template_dir: str) -> DataFrame:
    """Load the ``templates`` table from files like ``weekly_secondary.html`` and ``weekly_secondary_lang1.html``."""
    name, layout, lang = (
        regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    return spark.read.text(
        template_dir, wholetext=True, pathGlobFilter="*.html"
    ).select(
        name.alias("template_name"),
        layout.alias("layout"),
        lang.try_cast("bigint").alias("lang"),
        col("value").alias("body"),
    )
