"""DuckDB SQL fragments shared by the other `*_sql` modules.

The queries read the raw extracts through views of the same names. They are handwritten in the most
direct form, without the model's declarations, so that they validate the Spark code independently.
"""

FACILITIES = "(SELECT * FROM organisation WHERE niveau = 'structure')"
ENTITIES = "(SELECT * FROM organisation WHERE niveau = 'entite_juridique')"
CONDITIONS = "(SELECT * FROM nomenclature WHERE liste = 'pathologie')"
VALUE_SET = "(SELECT * FROM nomenclature WHERE liste = 'jdv_profession_autorisee')"
RESULTS = "(SELECT DISTINCT * FROM analyse_resultat)"
ALERTS = "(SELECT DISTINCT * FROM alerte)"

CODE_ENTRIES = """(
    SELECT * FROM nomenclature
    WHERE liste IN ('tre_profession', 'tre_diplome', 'tre_mode_exercice',
                    'tre_type_identifiant_structure', 'tre_type_entite_juridique',
                    'tre_role_cercle', 'tre_type_rdv', 'tre_type_doc', 'tre_type_analyse'))"""

THREADS = """(
    SELECT thread_id AS id, sujet, created_at FROM msg_message m WHERE thread_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY m.id) = 1)"""

RECIPIENTS = """(
    SELECT *, d.role, d.pro_id, d.patient_id, d.lu
    FROM (SELECT * EXCLUDE (destinataires, contenu), unnest(destinataires) AS d,
                 generate_subscripts(destinataires, 1)::INT AS pos
          FROM msg_message))"""

PATIENTS_ATTENDING = """(
    SELECT *, unnest(patient_ids) AS patient_id, generate_subscripts(patient_ids, 1)::INT AS pos
    FROM rendez_vous)"""

PRACTITIONERS_ATTENDING = """(
    SELECT *, unnest(professionnel_ids) AS professionnel_id,
           generate_subscripts(professionnel_ids, 1)::INT AS pos
    FROM rendez_vous)"""


def labels(code_list: str) -> str:
    return f"""(
        SELECT code, arg_min(libelle, id) AS libelle FROM nomenclature
        WHERE liste = '{code_list}' AND code IS NOT NULL AND libelle IS NOT NULL GROUP BY code)"""


def codes(code_list: str) -> str:
    return f"(SELECT code FROM {labels(code_list)})"


def cohort(code: str) -> str:
    return f"""(
        SELECT DISTINCT patient_id FROM cercle_de_soin
        WHERE patient_id IS NOT NULL
          AND pathologie_id IN (SELECT id FROM {CONDITIONS} WHERE code = '{code}'))"""


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_json(text: str) -> str:
    """Build a strict JSON check. DuckDB's own accepts trailing commas, NaN and Infinity."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({text}) AND NOT regexp_matches({masked_text}, '(?i),\s*[\]}}]|nan|inf'))"


def json_members(relation: str, text: str) -> str:
    """Select the `id`, `key`, `type` and `text` of each JSON object member in `relation`."""
    return rf"""(
        SELECT r.id, e.key, e.type, e.value ->> '$' AS text
        FROM {relation} r,
             json_each(CASE WHEN {is_json(text)} AND regexp_matches({text}, '^\s*\{{')
                            THEN {text} ELSE '{{}}' END) e
        QUALIFY row_number() OVER (PARTITION BY r.id, e.key ORDER BY e.id DESC) = 1)"""
