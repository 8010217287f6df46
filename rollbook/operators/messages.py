"""Select and render a message template for each report row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    regexp_extract_all,
    split,
    transform,
    zip_with,
)

from rollbook.config import BusinessRules
from rollbook.functions.dates import format_iso_date
from rollbook.functions.display import format_legend
from rollbook.functions.text import html_escaped, null_to_empty
from rollbook.operators.report import (
    COMPARISON_FIELDS,
    cell_names,
    build_cell_values,
    day_heading,
    legend_labels,
    merge_spelling,
)

PLACEHOLDER_PATTERN = r"\{\{([A-Za-z0-9_.]+)\}\}"


def with_template(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the ``template_name`` matching each row's ``layout`` and language ``cl``, and an ``is_fallback`` flag.

    Falls back to the layout's default if there is no template in that language. If several templates
    share a layout and language, the first by name is used so that the join never duplicates rows.
    """
    template_lookup = templates.groupBy("layout", col("lang").alias("cl")).agg(
        F.min("template_name").alias("translated")
    )
    defaults = template_lookup.filter(col("cl").isNull()).select(
        "layout", col("translated").alias("usual")
    )
    return (
        df.join(template_lookup, ["layout", "cl"], "left")
        .join(defaults, "layout", "left")
        .withColumn("template_name", coalesce("translated", "usual"))
        .withColumn("is_fallback", col("translated").isNull())
        .drop("translated", "usual")
    )


def _scalar_template_fields(rules: BusinessRules) -> dict[str, Column]:
    """Map each non-cell template field to an HTML-safe expression over a compact report row."""
    id_cols = [
        null_to_empty(col(column).cast("string"))
        for column in ("school_id", "student_id")
    ]
    message_id = concat_ws("-", format_iso_date("run_date"), *id_cols)
    return {
        **{
            name: col(source).cast("string")
            for name, source in COMPARISON_FIELDS.items()
        },
        **{f"d{day}_date": day_heading(day) for day in rules.day_numbers},
        "MGU": message_id,
        # Only free text needs escaping. Config values are literals, so they are escaped once at planning time.
        **dict.fromkeys(["fn", "student.first_name"], html_escaped(col("first_name"))),
        **dict.fromkeys(["ln", "student.last_name"], html_escaped(col("last_name"))),
        "codes_used": html_escaped(format_legend(legend_labels())),
        "contact_school_text": html_escaped(lit(rules.contact_school_text)),
        "mailset_link": concat(html_escaped(lit(rules.settings_link)), message_id),
        "unsub_link": concat(html_escaped(lit(rules.unsubscribe_link)), message_id),
    }


class MailMerge:
    """Renders templates by filling their ``{{field}}`` placeholders from compact report rows.

    Templates remain in a DataFrame. Each is parsed once into literal segments and the indices of the
    fields between them. The body is assembled in a single pass, so values that look like placeholders
    are never expanded.
    """

    def __init__(self, templates: DataFrame, rules: BusinessRules):
        scalar_fields = _scalar_template_fields(rules)
        field_names = split(
            lit(" ".join([*scalar_fields, *map(merge_spelling, cell_names(rules))])),
            " ",
        )
        self._values = concat(
            array(*scalar_fields.values()), build_cell_values(rules, html_escaped)
        )
        self._pieces = templates.select(
            "template_name",
            split("body", PLACEHOLDER_PATTERN).alias("literals"),
            regexp_extract_all("body", lit(PLACEHOLDER_PATTERN), 1).alias("fields"),
        ).withColumn(
            "numbers",
            transform(
                "fields", lambda f: array_position(field_names, f).cast("int") - 1
            ),
        )

    def unsupplied_fields(self) -> DataFrame:
        """Return ``template_name, field`` for each unknown placeholder. These always render as empty."""
        unknown_fields = F.filter("fields", lambda _, index: get("numbers", index) < 0)
        return self._pieces.select(
            "template_name", explode(array_distinct(unknown_fields)).alias("field")
        )

    def with_body(self, df: DataFrame) -> DataFrame:
        """Add ``body`` by rendering each row's ``template_name`` with HTML-escaped values."""
        body_parts = zip_with(
            "literals",
            "numbers",
            lambda text, index: concat_ws("", text, get("values", index)),
        )
        return (
            df.withColumn("values", self._values)
            .join(self._pieces.drop("fields"), "template_name", "left")
            .withColumn("body", array_join(body_parts, ""))
            .drop("values", "literals", "numbers")
        )
