"""DuckDB SQL equivalent of the request validation rules in `validation`."""

from carefold.plans.lookups_sql import codes, is_json, json_members


def _required_members_sql(*names: str) -> str:
    return " AND ".join(f"m['{name}'] IS NOT NULL" for name in names)


def _valid_date_sql(name: str) -> str:
    parsed_date = f"try_strptime(m['{name}'], '%Y-%m-%d')"
    return f"(m['{name}'] IS NULL OR strftime({parsed_date}, '%Y-%m-%d') = m['{name}'])"


def _valid_list_sql(name: str) -> str:
    text = f"m['{name}']"
    return rf"({text} IS NULL OR {is_json(text)} AND regexp_matches({text}, '^\s*\['))"


def _known_code_sql(name: str, code_list: str) -> str:
    return f"m['{name}'] IN {codes(code_list)}"


# Deduplicated requests, with their JSON members in the map `m` and a `valid` flag.
REQUESTS = rf"""
WITH feed AS (SELECT DISTINCT * FROM arrivage),
bodies AS (
    SELECT id, map_from_entries(list((key, text))) AS m FROM {json_members("feed", "corps")}
    GROUP BY id
)
SELECT id AS request_id, lot_id, emis_le, verbe, cible, m, coalesce(CASE verbe || ' ' || cible
    WHEN 'insert patient' THEN {_required_members_sql("nom", "prenom")} AND {_valid_date_sql("date_naissance")}
    WHEN 'insert professionnel' THEN {_required_members_sql("rpps", "nom", "prenom")}
        AND {_known_code_sql("profession_code", "tre_profession")}
        AND {_known_code_sql("diplome_code", "tre_diplome")}
    WHEN 'insert structure' THEN {_required_members_sql("nom", "identifiant")}
        AND {_known_code_sql("type_identifiant_code", "tre_type_identifiant_structure")}
    WHEN 'insert situation_exercice' THEN {_required_members_sql("rpps", "structure_nom", "date_debut")}
        AND {_known_code_sql("mode_exercice_code", "tre_mode_exercice")}
        AND {_valid_date_sql("date_debut")} AND {_valid_date_sql("date_fin")}
        AND (m['date_fin'] < m['date_debut']) IS NOT TRUE
    WHEN 'insert cercle_de_soin' THEN {_required_members_sql("ins", "rpps", "date_debut")}
        AND {_known_code_sql("role_code", "tre_role_cercle")} AND {_valid_date_sql("date_debut")}
    WHEN 'insert rendez_vous' THEN {_known_code_sql("type_rdv_code", "tre_type_rdv")}
        AND {_valid_list_sql("patients")} AND {_valid_list_sql("professionnels")}
    WHEN 'insert document' THEN {_required_members_sql("uri")} AND {_known_code_sql("type_document_code", "tre_type_doc")}
        AND (NOT map_contains(m, 'created_at') OR m['created_at'] = strftime(
             try_strptime(m['created_at'], '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ'))
    WHEN 'insert analyse_resultat' THEN {_required_members_sql("ins", "date_resultat")}
        AND {_known_code_sql("type_analyse_code", "tre_type_analyse")}
        AND {_valid_date_sql("date_prelevement")} AND {_valid_date_sql("date_resultat")}
    WHEN 'insert alerte' THEN m['type_code'] = 'ANALYSE_RESULTAT'
        AND (NOT map_contains(m, 'lu') OR m['lu'] IN ('true', 'false'))
    WHEN 'delete patient' THEN {_required_members_sql("ins")}
    WHEN 'delete professionnel' THEN {_required_members_sql("rpps")}
    WHEN 'delete structure' THEN {_required_members_sql("structure_nom")}
    WHEN 'delete entite_juridique' THEN {_required_members_sql("siret")}
    END, false) AS valid
FROM feed LEFT JOIN bodies USING (id)
"""
