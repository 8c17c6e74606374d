"""Export catalog text fields as marked-up plain text for proofreading, and merge the corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    last,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from terraloom.functions.text import extract_after_colon
from terraloom.jobs import job
from terraloom.operators.dedupe import last_per_key
from terraloom.plans.catalog.datasets import english_metadata
from terraloom.sources.files import FILE_METADATA_COLUMNS, explode_lines
from terraloom.sources.inputs import read_landed_files, read_input
from terraloom.sources.outputs import Outputs

# Markers and field labels used in the proofreading files.
DATASET_START = "** NEW DATASET **"
DATASET_NAME = "ds name:"
DATASET_ID = "ds id:"
METADATA_SECTION = "~ metadata ~"
LAYERS_SECTION = "~ layers ~"
WIDGETS_SECTION = "~ widgets ~"
METADATA_END = "~end_metadata~"
LAYER_END = "~end_layer~"
WIDGET_END = "~end_widget~"
LAYER_ID = "*layer id*:"
WIDGET_ID = "*widget id*:"
FIELD_LABELS = {"name": "*name*:", "description": "*description*:"}

LAYER_KEY = ["dataset_id", "layer_id"]


def parse_layer_edits(files: DataFrame) -> DataFrame:
    """Parse each layer's last complete block into (dataset_id, layer_id, new_name, new_description)."""
    line, line_no = col("line"), col("line_no")

    def parse_field(label: str) -> Column:
        return when(
            line.startswith(label),
            struct("line_no", extract_after_colon(line).alias("text")),
        )

    def forward_fill(label: str) -> Column:
        # Each file is read as a single row, which bounds the size of the window partition.
        return last(parse_field(label), ignorenulls=True).over(
            Window.partitionBy("file_path").orderBy("line_no")
        )

    end_line_no = F.min(when(line == LAYER_END, line_no))
    first_matches = {
        field: F.min(parse_field(label)) for field, label in FIELD_LABELS.items()
    }
    blocks = (
        explode_lines(files)
        .filter(
            line.startswith("*") | line.startswith(DATASET_ID) | (line == LAYER_END)
        )
        .withColumns(
            {
                "dataset_id": forward_fill(DATASET_ID).text,
                "opening": forward_fill(LAYER_ID),
            }
        )
        .filter(col("opening").isNotNull())
        .groupBy(
            *FILE_METADATA_COLUMNS,
            col("opening.line_no").alias("start"),
            col("opening.text").alias("layer_id"),
        )
        .agg(
            min_by("dataset_id", line_no).alias("dataset_id"),
            end_line_no.alias("end"),
            *(
                when(match.line_no < end_line_no, match.text).alias(f"new_{field}")
                for field, match in first_matches.items()
            ),
        )
        .filter(col("end").isNotNull())
    )
    latest_blocks = last_per_key(
        blocks, LAYER_KEY, ["modified_at", "file_path", "start"]
    )
    return latest_blocks.select(*LAYER_KEY, "new_name", "new_description")


@job
def copy_edit_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the proofread names and descriptions to the catalog's layers, and export the unedited layers."""
    layers = (
        read_input(spark, data_dir, "catalog_datasets")
        .select("dataset_id", posexplode("layers").alias("layer_no", "layer"))
        .withColumn("layer_id", col("layer.id"))
    )
    edits = parse_layer_edits(read_landed_files(spark, data_dir, "edits")).withColumn(
        "edited", lit(True)
    )
    text_cols = (
        coalesce(f"new_{field}", f"layer.{field}").alias(field)
        for field in FIELD_LABELS
    )
    merged = layers.join(edits, LAYER_KEY, "left").select(
        "dataset_id", "layer_no", "layer_id", *text_cols, "edited"
    )
    outputs = Outputs(spark, out_dir)
    saved_layers = outputs.save("catalog_layers", merged.fillna(False))
    outputs.export_json(
        "unedited_layers", saved_layers.filter(~col("edited")).drop("edited")
    )
    return saved_layers


@job
def copy_edit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each dataset's text fields for proofreading, using the markup that `copy_edit_merge` parses."""

    def format_field(label: str, text: Column) -> Column:
        return concat(lit(f"{label} "), regexp_replace(text, r"\r?\n", " "))

    def join_lines(*block_lines: Column | str) -> Column:
        return concat_ws("\n", *map(lit, block_lines))

    def format_layer(layer: Column) -> Column:
        fields = (
            format_field(label, layer[field]) for field, label in FIELD_LABELS.items()
        )
        return when(
            layer.id.isNotNull(),
            join_lines(format_field(LAYER_ID, layer.id), *fields, LAYER_END),
        )

    def format_widget(widget: Column) -> Column:
        name = format_field(FIELD_LABELS["name"], widget["name"])
        return when(
            widget.id.isNotNull(),
            join_lines(format_field(WIDGET_ID, widget.id), name, WIDGET_END),
        )

    text = join_lines(
        join_lines(
            DATASET_START,
            format_field(DATASET_NAME, col("name")),
            format_field(DATASET_ID, col("dataset_id")),
        ),
        join_lines(
            METADATA_SECTION,
            format_field(FIELD_LABELS["description"], english_metadata().description),
            METADATA_END,
        ),
        join_lines(LAYERS_SECTION, transform("layers", format_layer)),
        join_lines(WIDGETS_SECTION, transform("widgets", format_widget)),
    )
    return read_input(spark, data_dir, "catalog_datasets").select(
        "dataset_id", text.alias("text")
    )
