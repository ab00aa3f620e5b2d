"""Bronze: flatten the resources of one type out of landed pages into a typed table with lineage columns.

One narrow stage with no shuffle and no Python: prefix-filter the folder at the scan, decode the page, explode
entries, decode each resource with the entity's explicit schema and project the entity columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions import quantity_value
from medlake.sources.pages import in_folder, page_entries, parsed_once
from medlake.specs import EntitySpec


def flatten_entities(entries: DataFrame, spec: EntitySpec, source_file: bool = False) -> DataFrame:
    """Typed bronze rows from page entries (``resource_json`` plus page lineage) of any folder.

    ``source_file=True`` adds the page's ``file_path`` as a ``source_file`` lineage column.
    """
    r = F.from_json("resource_json", spec.resource_ddl)
    parsed = parsed_once(entries.where(F.col("resource_json").isNotNull()), "_r", r)
    return parsed.where(F.col("_r.resourceType") == spec.resource_type).select(
        F.col("_r.id").alias("id"),
        F.col("_r.resourceType").alias("resource_type"),
        *spec.extract(F.col("_r")),
        F.col("resource_json").alias("raw_json"),
        "extraction_timestamp",
        "api_url",
        "ingestion_date",
        *([F.col("file_path").alias("source_file")] if source_file else []),
    )


def bronze(pages: DataFrame, spec: EntitySpec, source_file: bool = False) -> DataFrame:
    """Every resource of ``spec``'s type in the ``raw/<Resource>/`` folder's parseable pages; an id in several
    pages gives several rows."""
    return flatten_entities(page_entries(in_folder(pages, spec.resource_type)), spec, source_file)


def observation_quantities(bronze_observation: DataFrame) -> DataFrame:
    """Each flattened Observation's quantity as text and as a number; zero is a value, '<5' is not a number."""
    number = quantity_value("value_quantity")
    return bronze_observation.select(
        "id",
        "ingestion_date",
        "value_quantity",
        number.alias("value_number"),
        F.when(number.isNotNull(), number == 0.0).alias("is_zero"),
    )
