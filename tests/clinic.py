"""A minimal clinic dataset that passes every validation rule. All data is synthetic."""

from datetime import date, timedelta

from carefold.functions.dates import utc

MONDAY = utc(2025, 3, 3)

CLINIC = {
    "nomenclature": [
        (1, "pathologie", "ASTH", "Asthme"),
        (2, "pathologie", "MIGR", "Migraine"),
        (3, "tre_profession", "GEN", "Généraliste"),
        (4, "tre_profession", "SAGE", "Sage-femme"),
        (5, "tre_profession", "OSTEO", "Ostéopathe"),
        (6, "tre_diplome", "DOC", "Doctorat"),
        (7, "tre_mode_exercice", "VAC", "Vacation"),
        (8, "tre_type_identifiant_structure", "REG", "Registre"),
        (9, "tre_type_entite_juridique", "ASSO", "Association"),
        (10, "tre_role_cercle", "SUIVI", "Suivi"),
        (11, "tre_type_rdv", "VISITE", "Visite"),
        (12, "tre_type_doc", "LETTRE", "Lettre"),
        (13, "tre_type_analyse", "FER", "Ferritine"),
        (14, "jdv_profession_autorisee", "GEN"),
        (15, "jdv_profession_autorisee", "SAGE"),
    ],
    "organisation": [
        (1, "structure", None, None, None, "Maison des Tilleuls", "REG", "R-1", 3),
        (2, "structure", None, None, None, "Laboratoire du Pont", "REG", "R-2", None),
        (3, "entite_juridique", "00000000000001", "Les Tilleuls", "ASSO"),
    ],
    "professionnel": [
        (1, "00000000001", "Arnavel", "Odile", "GEN", "DOC"),
        (2, "00000000002", "Brossec", "Yann", "SAGE", "DOC"),
    ],
    "situation_exercice": [
        (1, 1, 1, "VAC", date(2022, 5, 1)),
        (2, 2, 2, "VAC", date(2024, 9, 1)),
    ],
    "patient": [
        (1, "000000000000001", "Calvière", "Inès", date(1980, 2, 29)),
        (2, "000000000000002", "Dormac", "Noé", date(2011, 7, 4)),
    ],
    "cercle_de_soin": [
        (1, 1, 1, 1, "SUIVI", date(2024, 2, 1)),
        (2, 1, 2, None, "SUIVI", date(2024, 10, 1)),
    ],
    "rendez_vous": [
        (1, 1, "VISITE", MONDAY, MONDAY + timedelta(hours=1), "Box 1", None, [1], [1])
    ],
    "document_medical": [
        (1, 1, 1, None, "LETTRE", "https://files.invalid/1.pdf", None, MONDAY)
    ],
    "msg_message": [
        (
            1,
            1,
            "patient",
            None,
            1,
            "Bonjour",
            MONDAY,
            "Toux",
            [("professionnel", 1, None, True)],
        ),
        (
            2,
            1,
            "professionnel",
            1,
            None,
            "Passez",
            MONDAY,
            None,
            [("patient", None, 1, False)],
        ),
    ],
    "analyse_resultat": [
        (1, 1, 1, 2, "FER", date(2025, 3, 3), date(2025, 3, 5), None, "Bas")
    ],
    "alerte": [
        (
            1,
            "ANALYSE_RESULTAT",
            1,
            None,
            '{"analyse":"FER","patient":"Calvière"}',
            MONDAY,
            False,
        )
    ],
}
