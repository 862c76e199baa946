"""Raw extract schemas and the mapping from extracts to model tables.

Each extract is a file or folder at `<folder>/<name>.parquet`. Its rows may violate any model
constraint, except that `id` is never null and rows with the same id are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by

from carefold.model import CODE_LISTS, TABLES, VALUE_SET
from carefold.sources.locations import Location

FEED = "arrivage"
STAGING = "saisie"
TERMINOLOGY = "nomenclature"

SCHEMAS = {
    TERMINOLOGY: "id bigint, liste string, code string, libelle string",
    "organisation": (
        "id bigint, niveau string, siret string, raison_sociale string, type_code string,"
        " nom string, type_identifiant_code string, identifiant string, entite_juridique_id bigint"
    ),
    "professionnel": TABLES["professionnel"].schema,
    "situation_exercice": TABLES["situation_exercice"].schema,
    "patient": TABLES["patient"].schema,
    "cercle_de_soin": TABLES["cercle_de_soin"].schema,
    "rendez_vous": (
        f"{TABLES['rendez_vous'].schema},"
        " patient_ids array<bigint>, professionnel_ids array<bigint>"
    ),
    "document_medical": TABLES["document"].schema,
    "msg_message": (
        f"{TABLES['message'].schema}, sujet string, destinataires"
        " array<struct<role: string, pro_id: bigint, patient_id: bigint, lu: boolean>>"
    ),
    "analyse_resultat": TABLES["analyse_resultat"].schema,
    "alerte": TABLES["alerte"].schema,
    FEED: (
        "id bigint, lot_id bigint, emis_le timestamp, recu_le timestamp,"
        " verbe string, cible string, corps string"
    ),
    STAGING: (
        "id bigint, instruction_id bigint, cible string, emis_le timestamp,"
        " valeurs array<struct<colonne: string, valeur: string>>"
    ),
}

# Apart from the feed, these are the only extracts delivered with duplicates.
EXTRACTS_WITH_DUPLICATES = frozenset({"analyse_resultat", "alerte"})

# Maps each child table to the array column that stores it in its parent's extract.
LIST_COLUMNS = {
    "rdv_patient": "patient_ids",
    "rdv_professionnel": "professionnel_ids",
    "message_destinataire": "destinataires",
}

# Model tables stored in an extract with a different name.
_TABLES_BY_EXTRACT = {
    TERMINOLOGY: [*CODE_LISTS, VALUE_SET, "pathologie"],
    "organisation": ["entite_juridique", "structure"],
    "rendez_vous": ["rdv_patient", "rdv_professionnel"],
    "document_medical": ["document"],
    "msg_message": ["msg_thread", "message", "message_destinataire"],
}
_TABLE_NAME_COLUMNS = {TERMINOLOGY: "liste", "organisation": "niveau"}


def get_extract_name(table: str) -> str:
    """Return the name of the extract that contains a model table."""
    return next(
        (name for name, tables in _TABLES_BY_EXTRACT.items() if table in tables), table
    )


def get_extract_location(folder: Location, name: str) -> Location:
    return folder / f"{name}.parquet"


def read_extract(folder: Location, name: str) -> DataFrame:
    """Read an extract with its declared schema, failing fast if it is missing."""
    return get_extract_location(folder, name).read(SCHEMAS[name])


def unpack_table(extract: DataFrame, name: str, *passthrough: str) -> DataFrame:
    """Select model table `name` from its extract, keeping the extract's `passthrough` columns."""
    table = TABLES[name]
    df = extract
    if discriminator := _TABLE_NAME_COLUMNS.get(get_extract_name(name)):
        df = extract.filter(f"{discriminator} = '{name}'")
    elif name == "msg_thread":
        df = _derive_threads(extract)

    source_exprs = {table.row_id: "id"}
    if name in LIST_COLUMNS:
        df = extract.selectExpr(
            "*", f"posexplode({LIST_COLUMNS[name]}) AS (place, element)"
        )
        fields = [column for column in table.columns if column not in table.locator]
        source_exprs |= {
            c: f"element.{c}" if len(fields) > 1 else "element" for c in fields
        }
        source_exprs["pos"] = "place + 1"
    return df.selectExpr(
        *(f"{source_exprs.get(c, c)} AS {c}" for c in table.columns), *passthrough
    )


def distinct_elements(name: str, fields: Sequence[str]) -> str:
    """Build SQL that explodes the distinct values of `fields` in the array for table `name`."""
    array_col = LIST_COLUMNS[name]
    if len(fields) > 1:
        field_arrays = ", ".join(f"{array_col}.{field}" for field in fields)
        return f"inline(array_distinct(arrays_zip({field_arrays}))) AS ({', '.join(fields)})"
    is_struct_array = len(TABLES[name].columns) > len(TABLES[name].locator) + 1
    values = f"{array_col}.{fields[0]}" if is_struct_array else array_col
    return f"explode(array_distinct({values})) AS {fields[0]}"


def _derive_threads(messages: DataFrame) -> DataFrame:
    """Build one row per thread, using the subject and timestamp of its lowest-id message."""
    return (
        messages.filter("thread_id IS NOT NULL")
        .groupBy("thread_id")
        .agg(
            *(min_by(column, "id").alias(column) for column in ("sujet", "created_at"))
        )
        .withColumnRenamed("thread_id", "id")
    )


def pack_list_table(df: DataFrame, name: str) -> DataFrame:
    """Aggregate a child table into its extract format: the parent `id` and an ordered array."""
    table = TABLES[name]
    fields = [column for column in table.columns if column not in table.locator]
    element = f"struct({', '.join(fields)})" if len(fields) > 1 else fields[0]
    elements = expr(
        f"sort_array(collect_list(struct(pos, {element} AS element))).element"
    )
    return df.groupBy(col(table.row_id).alias("id")).agg(
        elements.alias(LIST_COLUMNS[name])
    )
