"""Random extracts sampled from small pools of edge-case values, so each edge case occurs often.

All content, including the malformed JSON, is synthetic. Foreign keys are skewed so that a third
reference the same parent, and ids require 64 bits.
"""

import json
import random
from datetime import date, timedelta

from carefold.functions.dates import utc
from carefold.model import CODE_LISTS, VALUE_SET

FIRST_ID = 2**53

NAMES = [
    "Balré",
    "balré",
    " BALRÉ\N{NO-BREAK SPACE}",
    "Balre\N{COMBINING ACUTE ACCENT}",
    "Le  Goff-d’Été",
    "-Tiret",
    'Gui"lle\\met\n',
    "Ωmega 🙂",
    "",
    " ",
]
HEALTH_NUMBERS = [f"{n:015}" for n in range(30)] + [
    "0 00 00 00 000 000 01",
    "0.0.2",
    "abc",
    "",
]
REGISTER_NUMBERS = [f"{n:03}" for n in range(30)] + ["7", ""]
PLACES = [f"Centre {n}" for n in range(12)] + ["centre 0", "Pôle é"]
CODES = ["A"] * 8 + ["B"] * 6 + ["a", "A ", "UNLABELLED", "MISSING"]
CONDITION_CODES = ["AF-001", "AF-003", "AF-003", "AF-010", "af-003", "AF-099"]

DAYS = [
    *(date(2023, 12, 28) + timedelta(n) for n in range(8)),
    *(date(2025, 2, 27) + timedelta(n) for n in range(4)),
    *(date(2025, 6, 29) + timedelta(n) for n in range(4)),
    date(2022, 6, 15),
    date(2024, 2, 29),
    date(2025, 1, 1),
    date(2026, 3, 1),
]
BIRTHS = [
    date(1900, 1, 1),
    date(1940, 1, 1),
    date(2004, 2, 29),
    date(2005, 12, 31),
    DAYS[-1],
]
BIRTHS += [date(1995, 3, 1), date(2015, 2, 28), date(2016, 2, 29)]

# Period boundaries and the start of daylight saving time in France.
ANCHORS = [
    utc(2023, 6, 1),
    utc(2024, 1, 1),
    utc(2025, 1, 1),
    utc(2025, 3, 30),
    utc(2025, 7, 1),
]
OFFSETS = [timedelta(minutes=m) for m in (-60, 0, 0, 30, 60, 90, 22 * 60, 23 * 60)]
OFFSETS += [timedelta(microseconds=-1), timedelta(minutes=30, microseconds=1)]

BROKEN_JSON = [
    "",
    "oops",
    '{"nom":"a","prenom":"b"',
    '{"nom":"a","prenom":"b"} trailing',
    '{"nom":"a","prenom":"b"}]',
    '{"nom":"a","prenom":"b"},{"nom":"c"}',
    '{"nom":"a","prenom":"b",}',
    "{'nom':'a','prenom':'b'}",
    '{"nom":NaN,"prenom":"b"}',
    '{"nom":"raw\ttab","prenom":"b"}',
]
NON_OBJECT_JSON = ["[]", '[{"nom":"a","prenom":"b"}]', "null", " 12 ", '"text"', '""']
PAYLOADS = [
    '{"patient":"Balré","analyse":"A"}',
    ' { "analyse" : "\\u0041" ,\n "pat\\u0069ent" : " s\\"\\\\ " } ',
    '{"patient":"first","analyse":"A","patient":"last"}',
    '{"patient":"first","patient":null}',
    '{"patient":12,"analyse":"12","a.b":-1.5e3,"":true,"Patient":false}',
    '{"patient":{"patient":"x","patient":"y"},"analyse":["A"],"s":"null"}',
    '{"patient":"","analyse":"{}"}',
    "{}",
]


class RandomDataGenerator(random.Random):
    def some(self, values, missing=0.08):
        return None if self.random() < missing else self.choice(values)

    def ids(self, count):
        return [FIRST_ID + 3 * n for n in range(count)]

    def reference(self, count, missing=0.08):
        """Return a foreign key to one of `count` parents, possibly null or orphaned.

        The first parent is a hot key.
        """
        return self.some(self.ids(count + 2) + [FIRST_ID] * (count // 2), missing)

    def instant(self, missing=0.05):
        return self.some(
            [anchor + offset for anchor in ANCHORS for offset in OFFSETS], missing
        )

    def list_of(self, generate_item):
        size = self.some([0, 1, 1, 1, 2, 3, 4])
        return None if size is None else [generate_item() for _ in range(size)]

    def rows(self, count, generate_row, copies=False):
        rows = [(row_id, *generate_row()) for row_id in self.ids(count)]
        if copies:
            rows += self.choices(rows, k=count // 10) + [rows[0]] * (count // 2)
        self.shuffle(rows)
        return rows

    def appointment(self):
        start = self.instant()
        end = (
            start + self.choice(OFFSETS)
            if start and self.random() < 0.9
            else self.instant()
        )
        return (
            *(
                self.reference(24),
                self.some(CODES),
                start,
                end,
                self.some(["Box"]),
                None,
            ),
            self.list_of(lambda: self.reference(80)),
            self.list_of(lambda: self.reference(30)),
        )

    def recipient(self):
        role = self.some(
            ["professionnel"] * 6 + ["patient"] * 4 + ["secretaire", "Patient"]
        )
        practitioner_id = self.reference(30, 0.1 if role == "professionnel" else 0.8)
        patient_id = self.reference(80, 0.1 if role == "patient" else 0.8)
        return self.some(
            [(role, practitioner_id, patient_id, self.some([True, False]))]
        )

    def message(self):
        return (
            self.reference(50),
            self.some(["professionnel", "patient"] * 4 + ["secretaire", "patient "]),
            *(
                self.reference(30, 0.3),
                self.reference(80, 0.4),
                self.some(NAMES),
                self.instant(),
            ),
            *(self.some(NAMES, 0.4), self.list_of(self.recipient)),
        )

    def body(self):
        dates = [str(day) for day in DAYS[:3]] * 12 + [
            "2025-02-29",
            "2025-1-1",
            "2025-01-01\n",
            3,
        ]
        timestamps = ["2024-02-29T23:59:59Z"] * 6 + [
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:00",
        ]
        health_ids = HEALTH_NUMBERS + ["new 1", "new 2", "new 3"] * 3
        registry_ids = REGISTER_NUMBERS + ["new 1", "new 2", 7] * 3
        pools = {
            **dict.fromkeys(
                ["prenom", "lieu", "objet", "uri", "titre"], NAMES + [12, True]
            ),
            **dict.fromkeys(
                ["fichier_uri", "resume_texte", "patient", "analyse", "Nom"], NAMES
            ),
            **dict.fromkeys(
                ["nom", "structure_nom", "raison_sociale"], PLACES + ["new"] * 2
            ),
            **dict.fromkeys(
                ["profession_code", "diplome_code", "type_identifiant_code"], CODES
            ),
            **dict.fromkeys(
                ["mode_exercice_code", "role_code", "type_rdv_code"], CODES
            ),
            **dict.fromkeys(["type_document_code", "type_analyse_code"], CODES),
            **dict.fromkeys(
                ["date_naissance", "date_debut", "date_prelevement"], dates
            ),
            **dict.fromkeys(["rpps", "siret", "identifiant"], registry_ids),
            "date_resultat": dates,
            "date_fin": dates + [None] * 40,
            "ins": health_ids,
            "pathologie_code": CONDITION_CODES + ["none"],
            "created_at": timestamps,
            "type_code": ["ANALYSE_RESULTAT"] * 6 + ["analyse_resultat"],
            "lu": [True, False] * 3 + ["true", "TRUE", 1],
            "patients": [self.choices(health_ids + [None], k=k) for k in range(6)]
            + ["x", {}],
            "professionnels": [self.choices(registry_ids + [[]], k=k) for k in range(6)]
            + [7],
        }
        fields = {name: self.some(pool, 0.04) for name, pool in pools.items()}
        payload = {
            name: value for name, value in fields.items() if self.random() > 0.07
        }
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        duplicate_key_json = '{"nom":"overridden","ins":null,' + text[1:]
        return self.some(
            [text] * 10
            + [duplicate_key_json, self.choice(BROKEN_JSON + NON_OBJECT_JSON)],
            0.01,
        )

    def request(self):
        tables = [
            "patient",
            "professionnel",
            "structure",
            "situation_exercice",
            "cercle_de_soin",
        ]
        tables += [
            "rendez_vous",
            "document",
            "analyse_resultat",
            "alerte",
            "entite_juridique",
        ]
        sent_at = self.instant(missing=0)
        operation = self.some(["insert"] * 20 + ["delete"] * 2 + ["INSERT"], 0.01)
        batch_id = self.reference(400, missing=0)
        return (
            batch_id,
            sent_at,
            sent_at + self.choice(OFFSETS),
            operation,
            self.some(tables, 0.01),
            self.body(),
        )


def generate_edge_case_extracts(seed: int = 1) -> dict[str, list[tuple]]:
    generator = RandomDataGenerator(seed)
    pick = generator.some
    foreign_key = generator.reference
    generate_rows = generator.rows

    entries = [("pathologie", pick(CONDITION_CODES), pick(NAMES)) for _ in range(12)]
    for name in [*CODE_LISTS, VALUE_SET, "tre_unheard_of"]:
        entries += [
            (name, "A", None),
            (name, "UNLABELLED", None),
            (name, None, "no code"),
        ]
        entries += [
            (name, code, f"{name} {n}")
            for n, code in enumerate(["A", "B", "A", "SPARE"])
        ]

    def generate_organisation():
        level = generator.choice(
            ["structure"] * 6 + ["entite_juridique"] * 3 + ["service"]
        )
        entity = pick(REGISTER_NUMBERS[:12]), pick(PLACES), pick(CODES)
        return (
            level,
            *entity,
            pick(PLACES),
            pick(CODES),
            pick(REGISTER_NUMBERS),
            foreign_key(24),
        )

    def generate_practitioner():
        return (
            pick(REGISTER_NUMBERS),
            pick(NAMES),
            pick(NAMES),
            pick(CODES),
            pick(CODES),
        )

    def generate_practitioner_role():
        return (
            foreign_key(30),
            foreign_key(24),
            pick(CODES),
            pick(DAYS),
            pick(DAYS, 0.4),
        )

    def generate_patient():
        return pick(HEALTH_NUMBERS, 0.4), pick(NAMES), pick(NAMES), pick(BIRTHS)

    def generate_membership():
        parent_ids = foreign_key(80), foreign_key(30), foreign_key(12)
        return *parent_ids, pick(CODES), pick(DAYS[:9]), pick(DAYS, 0.25)

    def generate_lab_result():
        parent_ids = foreign_key(80), foreign_key(30), foreign_key(24)
        return (
            *parent_ids,
            pick(CODES),
            pick(DAYS),
            pick(DAYS),
            pick(["a/b"]),
            pick(NAMES),
        )

    def generate_document():
        parent_ids = foreign_key(80), foreign_key(30, 0.4), foreign_key(24, 0.3)
        uri = pick(["https://files.invalid/a/b.pdf", "plain", "folder/", ""])
        return *parent_ids, pick(CODES), uri, pick(NAMES, 0.2), generator.instant()

    def generate_alert():
        alert_type = pick(["ANALYSE_RESULTAT"] * 9 + ["AUTRE"])
        payload = pick(PAYLOADS * 4 + BROKEN_JSON + NON_OBJECT_JSON)
        return (
            alert_type,
            foreign_key(30),
            foreign_key(24),
            payload,
            generator.instant(),
            pick([True, False]),
        )

    extracts = {
        "nomenclature": [
            (row_id, *entry) for row_id, entry in zip(generator.ids(999), entries)
        ],
        "organisation": generate_rows(24, generate_organisation),
        "professionnel": generate_rows(30, generate_practitioner),
        "situation_exercice": generate_rows(150, generate_practitioner_role),
        "patient": generate_rows(80, generate_patient),
        "cercle_de_soin": generate_rows(200, generate_membership),
        "rendez_vous": generate_rows(200, generator.appointment),
        "document_medical": generate_rows(200, generate_document),
        "msg_message": generate_rows(200, generator.message),
        "analyse_resultat": generate_rows(400, generate_lab_result, copies=True),
        "alerte": generate_rows(300, generate_alert, copies=True),
        "arrivage": generate_rows(900, generator.request, copies=True),
    }
    for name in (
        "cercle_de_soin",
        "rendez_vous",
        "document_medical",
        "analyse_resultat",
        "alerte",
    ):
        replayed_rows = generator.choices(extracts[name][:8], k=12)
        extracts[name] += [(n - 5, *row[1:]) for n, row in enumerate(replayed_rows)]
    return extracts
