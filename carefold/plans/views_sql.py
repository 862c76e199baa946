"""DuckDB SQL equivalents of the views in `views`."""

from carefold.plans.lookups_sql import FACILITIES, RESULTS, labels

V_PROFESSIONNEL = f"""
SELECT who.*, trade.libelle AS profession_libelle, degree.libelle AS diplome_libelle
FROM professionnel who
JOIN {labels("tre_profession")} trade ON who.profession_code = trade.code
JOIN {labels("tre_diplome")} degree ON who.diplome_code = degree.code
"""

V_SITUATION_EXERCICE = f"""
SELECT post.*, who.nom AS pro_nom, who.prenom AS pro_prenom, facility.nom AS structure_nom,
       practice.libelle AS mode_exercice_libelle
FROM situation_exercice post
JOIN professionnel who ON post.professionnel_id = who.id
JOIN {FACILITIES} facility ON post.structure_id = facility.id
JOIN {labels("tre_mode_exercice")} practice ON post.mode_exercice_code = practice.code
"""

V_RENDEZ_VOUS = f"""
SELECT booking.* EXCLUDE (patient_ids, professionnel_ids),
       (SELECT nom FROM {FACILITIES} f WHERE f.id = booking.structure_id) AS structure_nom,
       kind.libelle AS type_rdv_libelle
FROM rendez_vous booking
JOIN {labels("tre_type_rdv")} kind ON booking.type_rdv_code = kind.code
"""

V_DOCUMENT = f"""
SELECT doc.*, kind.libelle AS type_doc_libelle,
       (SELECT nom FROM professionnel WHERE id = doc.auteur_prof_id) AS auteur_pro_nom,
       (SELECT prenom FROM professionnel WHERE id = doc.auteur_prof_id) AS auteur_pro_prenom,
       (SELECT nom FROM {FACILITIES} f WHERE f.id = doc.auteur_struct_id) AS auteur_struct_nom
FROM document_medical doc
JOIN {labels("tre_type_doc")} kind ON doc.type_document_code = kind.code
"""

V_ANALYSE_RESULTAT = f"""
SELECT result.*, kind.libelle AS type_analyse_libelle,
       patient.nom AS patient_nom, patient.prenom AS patient_prenom,
       (SELECT nom FROM professionnel WHERE id = result.prescripteur_id) AS prescripteur_nom,
       (SELECT prenom FROM professionnel WHERE id = result.prescripteur_id) AS prescripteur_prenom,
       (SELECT nom FROM {FACILITIES} f WHERE f.id = result.laboratoire_id) AS labo_nom
FROM {RESULTS} result
JOIN {labels("tre_type_analyse")} kind ON result.type_analyse_code = kind.code
JOIN patient ON result.patient_id = patient.id
"""
