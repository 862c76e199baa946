"""Supported feed requests, each defined by a verb, a target table and the members of a JSON body.

A member named after a column inherits that column's type and constraints. Other members reference
a parent by business key, such as a national health number, because senders don't know our ids.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from carefold.functions.dates import DAY, MINUTE
from carefold.functions.json_text import to_json_object
from carefold.model import TABLES, Field

TEXT_LIST = "array<string>"

# Appointments start 24 hours after the request is sent and last 30 minutes.
BOOKING_LEAD_TIME = DAY
BOOKING_DURATION = 30 * MINUTE

# Lookup table and key column for each member that references a parent.
LOOKUP_SOURCES = {
    "ins": ("patient", "ins"),
    "patients": ("patient", "ins"),
    "rpps": ("professionnel", "rpps"),
    "professionnels": ("professionnel", "rpps"),
    "structure_nom": ("structure", "nom"),
    "raison_sociale": ("entite_juridique", "raison_sociale"),
    "siret": ("entite_juridique", "siret"),
    "pathologie_code": ("pathologie", "code"),
}


@dataclass(frozen=True)
class RequestKind:
    """A supported combination of verb and target table.

    Attributes:
        lookups: Maps a member to the column that receives its resolved ids. A request produces
            one row per match.
        lists: Maps a member that lists several people to its junction table.
        lowest_match: Whether to use only the lowest matching id for each lookup.
        derive: Returns the derived columns, which no member supplies directly.
    """

    verb: str
    table: str
    members: Sequence[Field]
    lookups: Mapping[str, str] = field(default_factory=dict)
    lists: Mapping[str, str] = field(default_factory=dict)
    lowest_match: bool = False
    checks: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[], dict[str, Column]] = dict

    @property
    def test(self) -> str:
        """Null-safe SQL predicate that matches requests of this kind."""
        return f"(verbe <=> '{self.verb}' AND cible <=> '{self.table}')"

    @property
    def row_order(self) -> list[str]:
        """Sort columns used to resolve key conflicts and assign ids to new rows."""
        return ["request_id", *self.lookups.values()]

    @property
    def codes(self) -> list[Field]:
        return [member for member in self.members if member.parent]


def build_kind_filter(kinds: Iterable[RequestKind]) -> str:
    """Build a SQL predicate that matches requests of any of the given kinds."""
    return f"({' OR '.join(kind.test for kind in kinds)})"


def build_alert_payload(analysis_column: str, surname_column: str) -> Column:
    """Build a lab alert's JSON payload from the analysis and patient surname columns."""
    return to_json_object(
        col(analysis_column).alias("analyse"), col(surname_column).alias("patient")
    )


def _next_day_slot() -> dict[str, Column]:
    start_micros = unix_micros("emis_le") + BOOKING_LEAD_TIME
    return {
        "date_heure_debut": timestamp_micros(start_micros),
        "date_heure_fin": timestamp_micros(start_micros + BOOKING_DURATION),
    }


def _insert(
    table_name: str,
    columns: Sequence[str],
    lookups: Mapping[str, str] | None = None,
    extra_members: Sequence[Field] = (),
    **options,
) -> RequestKind:
    table, lookups = TABLES[table_name], lookups or {}
    members = [table[column] for column in columns]
    members += [
        Field(member, required=table[fk].required) for member, fk in lookups.items()
    ]
    return RequestKind(
        "insert", table_name, [*members, *extra_members], lookups, **options
    )


def _delete(table_name: str, member: str) -> RequestKind:
    return RequestKind(
        "delete", table_name, [Field(member, required=True)], {member: "id"}
    )


INSERTS = {
    kind.table: kind
    for kind in [
        _insert("patient", ["ins", "nom", "prenom", "date_naissance"]),
        _insert(
            "professionnel",
            ["rpps", "nom", "prenom", "profession_code", "diplome_code"],
        ),
        _insert(
            "structure",
            ["nom", "type_identifiant_code", "identifiant"],
            {"raison_sociale": "entite_juridique_id"},
            lowest_match=True,
        ),
        _insert(
            "situation_exercice",
            ["mode_exercice_code", "date_debut", "date_fin"],
            {"rpps": "professionnel_id", "structure_nom": "structure_id"},
            checks=TABLES["situation_exercice"].checks,
        ),
        _insert(
            "cercle_de_soin",
            ["role_code", "date_debut"],
            {
                "ins": "patient_id",
                "rpps": "professionnel_id",
                "pathologie_code": "pathologie_id",
            },
        ),
        _insert(
            "rendez_vous",
            ["type_rdv_code", "lieu", "objet"],
            {"structure_nom": "structure_id"},
            [Field("patients", TEXT_LIST), Field("professionnels", TEXT_LIST)],
            lists={"patients": "rdv_patient", "professionnels": "rdv_professionnel"},
            derive=_next_day_slot,
        ),
        _insert(
            "document",
            ["type_document_code", "uri", "titre", "created_at"],
            {"ins": "patient_id", "rpps": "auteur_prof_id"},
        ),
        _insert(
            "analyse_resultat",
            [
                "type_analyse_code",
                "date_prelevement",
                "date_resultat",
                "fichier_uri",
                "resume_texte",
            ],
            {
                "ins": "patient_id",
                "rpps": "prescripteur_id",
                "structure_nom": "laboratoire_id",
            },
        ),
        _insert(
            "alerte",
            ["type_code", "lu"],
            {"rpps": "cible_pro_id"},
            [Field("patient"), Field("analyse")],
            derive=lambda: {"payload_json": build_alert_payload("analyse", "patient")},
        ),
    ]
}

DELETES = {
    kind.table: kind
    for kind in [
        _delete("patient", "ins"),
        _delete("professionnel", "rpps"),
        _delete("structure", "structure_nom"),
        _delete("entite_juridique", "siret"),
    ]
}

ALL_KINDS = (*INSERTS.values(), *DELETES.values())
