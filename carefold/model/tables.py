"""The care-coordination model. Table and column names are French because user SQL relies on them.

Loads, validation, inserts and deletes share these definitions, so each constraint is declared once.
"""

from graphlib import TopologicalSorter

from carefold.model.rules import Field, OnDelete, Table, Unique

CODE_LISTS = (
    "tre_profession",
    "tre_diplome",
    "tre_mode_exercice",
    "tre_type_identifiant_structure",
    "tre_type_entite_juridique",
    "tre_role_cercle",
    "tre_type_rdv",
    "tre_type_doc",
    "tre_type_analyse",
)
VALUE_SET = "jdv_profession_autorisee"

# Allowed values for the three enum columns.
SENDER_ROLES = ("professionnel", "patient", "secretaire")
RECIPIENT_ROLES = ("professionnel", "patient")
ALERT_TYPE = "ANALYSE_RESULTAT"


def _required_field(name: str, data_type: str = "string") -> Field:
    return Field(name, data_type, required=True)


def _code_field(name: str, code_list: str) -> Field:
    return Field(name, required=True, parent=code_list)


def _cascade_foreign_key(name: str, parent: str, required: bool = True) -> Field:
    return Field(name, "bigint", required, parent, OnDelete.CASCADE)


def _set_null_foreign_key(name: str, parent: str) -> Field:
    return Field(name, "bigint", parent=parent, on_delete=OnDelete.CLEAR)


_ID = _required_field("id", "bigint")
_SOURCE_ID = Field("source_id", "bigint", hidden=True)
_CREATED_AT = Field("created_at", "timestamp", required=True, default="now")
_READ_FLAG = Field("lu", "boolean", required=True, default="false")
_PERIOD = [_required_field("date_debut", "date"), Field("date_fin", "date")]
_PERIOD_CHECK = {"period": "date_fin >= date_debut"}


def _code_list_table(name: str) -> Table:
    fields = [_required_field("code"), _required_field("libelle"), _SOURCE_ID]
    return Table(name, fields, primary_key=["code"], row_id="source_id")


def _attendance_table(attendee_table: str) -> Table:
    fields = [
        _cascade_foreign_key("rdv_id", "rendez_vous"),
        _cascade_foreign_key(f"{attendee_table}_id", attendee_table),
        Field("pos", "int", hidden=True),
    ]
    return Table(
        f"rdv_{attendee_table}",
        fields,
        primary_key=["rdv_id", f"{attendee_table}_id"],
        row_id="rdv_id",
    )


_TERMINOLOGY = [
    *map(_code_list_table, CODE_LISTS),
    Table(
        VALUE_SET,
        [_code_field("code", "tre_profession"), _SOURCE_ID],
        primary_key=["code"],
        row_id="source_id",
    ),
    Table("pathologie", [_ID, _required_field("code"), _required_field("libelle")]),
]

_DIRECTORY = [
    Table(
        "entite_juridique",
        [
            _ID,
            _required_field("siret"),
            _required_field("raison_sociale"),
            _code_field("type_code", "tre_type_entite_juridique"),
        ],
        unique=[Unique("siret", ["siret"])],
    ),
    Table(
        "structure",
        [
            _ID,
            _required_field("nom"),
            _code_field("type_identifiant_code", "tre_type_identifiant_structure"),
            _required_field("identifiant"),
            _set_null_foreign_key("entite_juridique_id", "entite_juridique"),
        ],
        unique=[Unique("identifier", ["type_identifiant_code", "identifiant"])],
    ),
    Table(
        "professionnel",
        [
            _ID,
            _required_field("rpps"),
            _required_field("nom"),
            _required_field("prenom"),
            _code_field("profession_code", "tre_profession"),
            _code_field("diplome_code", "tre_diplome"),
        ],
        unique=[Unique("rpps", ["rpps"])],
    ),
    Table(
        "situation_exercice",
        [
            _ID,
            _cascade_foreign_key("professionnel_id", "professionnel"),
            _cascade_foreign_key("structure_id", "structure"),
            _code_field("mode_exercice_code", "tre_mode_exercice"),
            *_PERIOD,
        ],
        unique=[
            Unique(
                "open_post", ["professionnel_id", "structure_id"], "date_fin IS NULL"
            )
        ],
        checks=_PERIOD_CHECK,
    ),
]

_CARE = [
    Table(
        "patient",
        [
            _ID,
            Field("ins"),
            _required_field("nom"),
            _required_field("prenom"),
            Field("date_naissance", "date"),
        ],
        unique=[Unique("ins", ["ins"])],
    ),
    Table(
        "cercle_de_soin",
        [
            _ID,
            _cascade_foreign_key("patient_id", "patient"),
            _cascade_foreign_key("professionnel_id", "professionnel"),
            _set_null_foreign_key("pathologie_id", "pathologie"),
            _code_field("role_code", "tre_role_cercle"),
            *_PERIOD,
        ],
        unique=[
            Unique(
                "membership",
                [
                    "patient_id",
                    "professionnel_id",
                    "pathologie_id",
                    "role_code",
                    "date_debut",
                ],
            )
        ],
        checks=_PERIOD_CHECK,
    ),
    Table(
        "rendez_vous",
        [
            _ID,
            _set_null_foreign_key("structure_id", "structure"),
            _code_field("type_rdv_code", "tre_type_rdv"),
            _required_field("date_heure_debut", "timestamp"),
            _required_field("date_heure_fin", "timestamp"),
            Field("lieu"),
            Field("objet"),
        ],
        checks={"period": "date_heure_fin > date_heure_debut"},
    ),
    _attendance_table("patient"),
    _attendance_table("professionnel"),
    Table(
        "document",
        [
            _ID,
            _cascade_foreign_key("patient_id", "patient", required=False),
            _set_null_foreign_key("auteur_prof_id", "professionnel"),
            _set_null_foreign_key("auteur_struct_id", "structure"),
            _code_field("type_document_code", "tre_type_doc"),
            _required_field("uri"),
            Field("titre"),
            _CREATED_AT,
        ],
    ),
    Table(
        "analyse_resultat",
        [
            _ID,
            _cascade_foreign_key("patient_id", "patient"),
            _set_null_foreign_key("prescripteur_id", "professionnel"),
            _set_null_foreign_key("laboratoire_id", "structure"),
            _code_field("type_analyse_code", "tre_type_analyse"),
            Field("date_prelevement", "date"),
            _required_field("date_resultat", "date"),
            Field("fichier_uri"),
            Field("resume_texte"),
        ],
    ),
]

_MESSAGING = [
    Table("msg_thread", [_ID, Field("sujet"), _CREATED_AT]),
    Table(
        "message",
        [
            _ID,
            _cascade_foreign_key("thread_id", "msg_thread"),
            Field("sender_role", required=True, allowed=SENDER_ROLES),
            _set_null_foreign_key("sender_pro_id", "professionnel"),
            _set_null_foreign_key("sender_patient_id", "patient"),
            _required_field("contenu"),
            _CREATED_AT,
        ],
    ),
    Table(
        "message_destinataire",
        [
            _cascade_foreign_key("message_id", "message"),
            Field("pos", "int"),
            Field("role", required=True, allowed=RECIPIENT_ROLES),
            _cascade_foreign_key("pro_id", "professionnel", required=False),
            _cascade_foreign_key("patient_id", "patient", required=False),
            _READ_FLAG,
        ],
        primary_key=["message_id", "pos"],
        unique=[
            Unique("recipient_pro", ["message_id", "pro_id"], "pro_id IS NOT NULL"),
            Unique(
                "recipient_patient",
                ["message_id", "patient_id"],
                "patient_id IS NOT NULL",
            ),
        ],
        checks={
            "one_target": "(pro_id IS NULL) != (patient_id IS NULL)"
            " AND role = IF(pro_id IS NULL, 'patient', 'professionnel')"
        },
        row_id="message_id",
    ),
    Table(
        "alerte",
        [
            _ID,
            Field("type_code", required=True, allowed=[ALERT_TYPE]),
            _cascade_foreign_key("cible_pro_id", "professionnel", required=False),
            _cascade_foreign_key("cible_struct_id", "structure", required=False),
            Field("payload_json", required=True, holds_json=True),
            _CREATED_AT,
            _READ_FLAG,
        ],
    ),
]

TABLES = {
    table.name: table for table in [*_TERMINOLOGY, *_DIRECTORY, *_CARE, *_MESSAGING]
}


def references_to(*parents: str) -> list[tuple[Table, Field]]:
    """Return a (table, field) pair for each foreign key that references one of `parents`."""
    return [
        (t, f) for t in TABLES.values() for f in t.references if f.parent in parents
    ]


def parents_first() -> list[list[Table]]:
    """Return the tables in topologically sorted layers, each referencing only earlier layers."""
    graph = TopologicalSorter(
        {t.name: [f.parent for f in t.references] for t in TABLES.values()}
    )
    graph.prepare()
    layers = []
    while names := graph.get_ready():
        layers.append([TABLES[name] for name in names])
        graph.done(*names)
    return layers
