"""Generate small, schema-valid tables of edge cases: nulls, duplicates, ties, extra whitespace and very large values.

All names, addresses, numbers and garbled text are synthetic test data.
"""

from datetime import timedelta
from random import Random

from tests.support import NOON

SUPPLIERS = [
    "Atlas Bureau",
    "ATLAS  bureau ",
    "Équipe Delta",
    "Equipe Delta",
    'Zénith; "Z"',
    "😀 Shop",
    "Ａ",
    "",
    None,
]
NUMBERS = [f"24/{number:04d}" for number in range(30)] + [
    "F2400007",
    " 24/0001",
    "",
    None,
]
REFS = [
    "KB-100",
    "KB-100",
    "KB-100",
    "MN-240",
    "CB-3",
    "HS-7",
    "PN-1",
    "É-1",
    "BG-9",
    "",
    None,
]
DESIGNATIONS = [
    "Clavier",
    'Écran 21,5"',
    " Câble ",
    "Sac\nà dos",
    "a,b;c\r\nd",
    '#1 \\ "',
    "Divers",
    "",
    None,
]
QUANTITIES = [
    "1",
    "2",
    "2",
    "3",
    " 4 ",
    "2.0",
    "2.5",
    "-1",
    "0",
    "1e1",
    "2147483647",
    "2147483648",
    "l",
    "",
    None,
]
AMOUNTS = [
    "10",
    "10",
    "10.5",
    "20.000",
    "0.0005",
    "-7.25",
    "1.5E+2",
    ".5",
    "5.",
    "1000",
    "12,500",
    "1e30",
    "\t3",
    "",
    None,
]
RATES = [
    "19 %",
    "19%",
    "7 %",
    "0 %",
    "13%",
    "07 %",
    "119 %",
    "18 %",
    "exonéré",
    "",
    None,
]
PHONES = ["70 000 111", "70.000.111", "70000112", "71 000 113", "7000", "", None]
ISO_DATES = [
    "2024-01-31",
    "2024-01-31",
    "2024-02-29",
    "2023-01-05",
    "2022-11-30",
    "2023-02-29",
    "2024-1-5",
    "",
    None,
]
FRENCH_DATES = [
    "5. février 2024",
    "05.FEVRIER2024",
    "31 janvier 2024",
    " 1\xa0août 2023 ",
    "31 avril 2024",
    "5 févr 2024",
]

INVOICE_LINES = [
    " Fournisseur: Atlas Bureau",
    "Fournisseur\xa0Équipe Delta\t",
    "Fournisseur: ",
    "Adresse Fournisseur: 4 Rue des Oliviers; bloc B",
    'Adresse - 2 Rue "Nouvelle"',
    "Adresse:",
    "N° téléphone 70 000 111 Fax: 70.000.1129",
    "Tél.  ",
    "TEL: +216 (70) 000/111",
    "E-mail : Compta@Atlas.example",
    "N° VF 24/0101",
    "N° VF:F2400007",
    "FACTURE N° A12-7",
    "Code Client: 004217",
    "Nom Client: EXEMPLE SARL",
    "Mat. Fiscal: 0000001/A/B/C/000 Date 31. janvier 2024",
    "Mat. Fiscal: ",
    "Date: 12 août 2024",
    "Date 30 février 2024",
    "date 06-01-2021",
    "KB-100 Clavier USB 105 touches 2 25,500 51,000 19 %",
    "xx PN-1 Stylo\rbleu 10 0,800 8,000 19% Fournisseur Ici",
    "MN-240 Ecran 24 3 400,000 1 200,000 7 %",
    "MN-241 Ecran 2 2 400,000 4\xa0800,000 7 %",
    "CB-3 Cable HDMI 4 5,000 20,000| 19 %",
    "HS-7 Casque 1,C0 audio 2 15.000 30.C0O 19 %",
    "|SW-8| Switch 8 ports| 1 | 33.250| 19%|",
    "SW-9 Switch 8 2 100 133,250 19 %",
    "BG-9 Sac 99999999999 1.234,500 9999999999999999,0 19 %",
    "BG-8 Sac 1 |9999999999999999,0 2,0 19 %",
    "A    1 2 3 4%",
    "GD-1 Guide ? 25,000 125,000 0%",
    "1 25,000 7 %",
    "SN:X1**GARANTIE 1AN** 0%",
    "SN:Y2 - GARANTIE 1 MOIS",
    "SN:Z3éGARANTIE 1AN",
    "Total H. Taxes TND 51,000",
    "total tva: 9,690",
    "Timbre Fiscal 0,600",
    "Net à Payer 61,300",
    "TOTAL À PAYER : 1 302,000 NET A PAYER 5",
    "Net à Payer 99999999999999999",
    "TVA 13% 296,400",
    "51,000 |19 % |9,700",
    "1 051.000 7% 1,000",
    "Honoraires de conseil",
    "===== no marker =====",
    "===== a.pdf - Page 1 ===== ",
    "",
]
CV_LINES = [
    "Courriel : lina.test@example.org.",
    "LINA.TEST@EXAMPLE.ORG, +216 20 000 000",
    "sami@boîte.example +216-21-000-001",
    "+216 20",
    "000 000",
    "https://www.linkedin.example/in/exemple, http://github.example/exemple\xa0x",
    "  Licence en informatique\t",
    "UNIVERSITÉ Exemple",
    "Universite sans accent",
    "Python, MySQL, JavaScript, C++",
    "C# et R&D, node.js, Power",
    "BI _Java Spark+ éHive 𝐀Linux",
    "android / flutter / sql",
    'مهندس 😀 "x"',
    "",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    builders = (
        _scan_files,
        _ocr_dumps,
        _ocr_texts,
        _cv_pages,
        _facture_csv,
        _student_csv,
    )
    builders += (
        _facture_temp,
        _achat,
        _facture,
        _fournisseur,
        _line_labels,
        _page_images,
    )
    return {builder.__name__[1:]: builder(random) for builder in builders}


def _text(
    random: Random, lines: list[str], max_lines: int, line_sep: str = "\n"
) -> str:
    return line_sep.join(random.choices(lines, k=random.randint(0, max_lines)))


def _random_timestamp(random: Random):
    return NOON + timedelta(hours=random.choice([-2000, -24, 0, 0, 24, 25, 48]))


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 3)
    return random.sample(rows, len(rows))


def _random_row(random: Random, **choices: list) -> dict:
    return {column: random.choice(values) for column, values in choices.items()}


def _random_item(random: Random) -> dict:
    return _random_row(
        random,
        ref=REFS,
        designation=DESIGNATIONS,
        qte=QUANTITIES,
        prix_unit=AMOUNTS,
        montant=AMOUNTS,
        tva=RATES,
    )


def _random_contacts(random: Random) -> dict:
    return _random_row(
        random,
        adresse_f=["1 Rue A", "2 Rue B", "", None],
        tel_fournisseur=PHONES,
        fax_fournisseur=PHONES,
    )


def _scan_files(random: Random) -> list[dict]:
    rows = []
    for i in range(120):
        prefix = random.choice(
            ["facture/", "facture/2024/_", "cv/", "cv/", "CV/", "a.b/", "/", ""]
        )
        lines = CV_LINES if prefix == "cv/" else [*INVOICE_LINES, "===== Page 1 ====="]
        text = "\f".join(
            _text(random, lines, 12, random.choice(["\n", "\r\n"]))
            for _ in range(random.randint(1, 3))
        )
        content = random.choice([text.encode()] * 8 + [b"", b"\f", b"a\fb\xff"])
        key = f"{prefix}reçu, {i}{random.choice(['.pdf'] * 5 + ['.PDF', '.pdf.part', '.', ''])}"
        rows.append(
            {
                "object_key": key,
                "modified_at": _random_timestamp(random),
                "content": content,
            }
        )
    return rows


def _ocr_dumps(random: Random) -> list[dict]:
    rows = []
    for i in range(40):
        parts = [_text(random, INVOICE_LINES, 2)] if i % 2 else []
        for _ in range(random.randint(0, 8)):
            doc_prefix = random.choice(["a.pdf - ", "a.pdf - ", "b - Page 2 - ", ""])
            parts += [
                f"===== {doc_prefix}Page {random.choice(['1', '2', '03', '4'])} =====",
                _text(random, INVOICE_LINES, 22),
            ]
        content = "\n".join(parts).replace("\n", random.choice(["\n", "\r\n"]))
        rows.append(
            {
                "source": f"ocr/lot {i}.txt",
                "written_at": _random_timestamp(random),
                "content": content,
            }
        )
    return rows


def _ocr_texts(random: Random) -> list[dict]:
    rows = [
        {
            "filename": f"doc_{i}.pdf",
            **_random_row(
                random,
                extracted_text=[_text(random, INVOICE_LINES, 20, " ")] * 5 + [None],
                doc_type=["a", "", None],
            ),
        }
        for i in range(40)
    ]
    return _with_duplicates(random, rows)


def _line_labels(random: Random) -> list[dict]:
    return [
        _random_row(
            random, line=[*INVOICE_LINES, None], line_type=["item", "other", "", None]
        )
        for _ in range(80)
    ]


def _page_images(random: Random) -> list[dict]:
    rows = []
    for i in range(60):
        shape = _random_row(
            random,
            width=[1, 3, 8, 8, 8, 0, -2],
            height=[1, 4, 4, 4, -1],
            channels=[1, 1, 3, 3, 2],
        )
        intensities = random.choice(
            [range(256), [7], [0, 255], [10, 20, 30], [120, 136]]
        )
        pixels = bytes(
            random.choices(
                intensities, k=abs(shape["width"] * shape["height"] * shape["channels"])
            )
        )
        pixels = random.choice([pixels] * 8 + [pixels[1:], None])
        rows.append(
            {"doc_id": f"scan{i // 3}.pdf", "page_no": i % 3, **shape, "pixels": pixels}
        )
    return _with_duplicates(random, rows)


def _cv_pages(random: Random) -> list[dict]:
    rows = []
    for i in range(70):
        page_count = random.choice([1, 1, 2, 3, 11, 0])
        for page_no in [
            page for page in range(1, page_count + 1) if random.random() < 0.95
        ] + random.choice([[], [], [0], [12]]):
            rows.append(
                {
                    "fichier": f"cv/{i}.pdf",
                    "page_no": page_no,
                    "page_count": random.choice([page_count] * 20 + [2]),
                    "received_at": _random_timestamp(random),
                    "text": random.choice([_text(random, CV_LINES, 4)] * 9 + [None]),
                    "error": random.choice([None] * 30 + [f"timeout {page_no}", ""]),
                }
            )
    return _with_duplicates(random, rows)


def _csv_file(file_name: str, lines: list[str], first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


def _facture_csv(random: Random) -> list[dict]:
    field_values = ["007", " x ", '"a;b"', '"21,5"""', '""', "", "é\\", "#", "1e3"]
    records = [
        ";".join(random.choices(field_values, k=random.choice([1, 5, 13, 13, 15])))
        for _ in range(40)
    ]
    return (
        _csv_file(
            "a.csv", [' a b ;a_b;;"c;d"; ', "", "  ", "\t", *records, *records[:5]]
        )
        + _csv_file(
            "typed.csv",
            ["i;l;d;huge;s", "+1;1;1;1; 1", "007;2147483648;.5e1;9223372036854775808"],
        )
        + _csv_file("header only.csv", ["x;y"])
        + _csv_file("blank header.csv", ["", "1"])
        + _csv_file("no header.csv", records[:3], first=2)
    )


def _student_csv(random: Random) -> list[dict]:
    skill_levels = ["Weak", " weak ", "STRONG", "Average"] * 5 + [
        "Expert",
        "\tWeak",
        " ",
        "",
    ]
    field_values = [
        ["1", "+1", "01", "4294967296"] * 4 + [" 1", "1.0", "", "9" * 20],
        ["Ana", '"Ana"', '"B, ""Jr"""'] * 4 + [""],
        ["20"] * 12 + ["21", "4294967296"],
        ["3.5", "3.50", " 35e-1"] * 5 + ["NaN", "1e999"],
        ["Web", " Web"],
        ["Analyst", "Tester"],
        ["Weak", "weak"],
        ["Strong"],
        skill_levels,
        ["surplus"],
    ]
    header = (
        " Student ID ,Full Name,Age,GPA,Interested Domain,Future Career,Python,SQL,Java"
    )

    def generate_records() -> list[str]:
        return [
            ",".join(
                map(random.choice, field_values[: random.choice([9] * 8 + [0, 7, 10])])
            )
            for _ in range(120)
        ]

    return _csv_file("b.csv", [header, *generate_records()]) + _csv_file(
        "É.csv", [header, *generate_records()]
    )


def _facture_temp(random: Random) -> list[dict]:
    rows = [
        {
            "batch_id": batch_id,
            "line_no": line_no,
            "loaded_at": _random_timestamp(random),
            **_random_row(
                random,
                num_facture=[*NUMBERS[-16:], "new/1", "new/2"],
                fournisseur=[*SUPPLIERS, "Nouveau"],
            ),
            **_random_row(
                random, date=[*FRENCH_DATES, "", None], code_client=["01", "1", None]
            ),
            **_random_contacts(random),
            **_random_item(random),
        }
        for batch_id in range(5)
        for line_no in range(1, 25)
    ]
    return _with_duplicates(random, rows)


def _achat(random: Random) -> list[dict]:
    rows = [
        {
            "num_facture": random.choice(NUMBERS[3:]),
            "loaded_at": _random_timestamp(random),
            **_random_item(random),
        }
        for _ in range(500)
    ]
    shared_items = [_random_item(random) for _ in range(3)]
    rows += [
        {"num_facture": invoice_no, **item}
        for invoice_no in ("D1", "D2")
        for item in random.sample(shared_items, 3)
    ]
    rows += [{"num_facture": "D3", **item} for item in [*shared_items, shared_items[0]]]
    rows += [
        {"ref": ref, "designation": "Clavier"}
        for ref in ("KB-10", "KB-1000", "KB-1O0", "BK-100", "E-1")
    ]
    rows += [
        {"ref": f"C{i + offset}", "designation": f"chain {i}"}
        for i in range(9)
        for offset in (0, 1)
    ]
    return rows + [
        {"qte": "1", "prix_unit": "119", "montant": amount, "tva": "19 %"}
        for amount in ("100.001", "100.002")
    ]


def _facture(random: Random) -> list[dict]:
    rows = [
        {
            "loaded_at": _random_timestamp(random),
            **_random_row(
                random,
                num_facture=NUMBERS,
                date=ISO_DATES,
                code_client=["01", "1", "", None],
            ),
            "fournisseur": random.choice(
                [*SUPPLIERS, *["Atlas Bureau"] * 4, "Inconnu"]
            ),
        }
        for _ in range(70)
    ]
    shared_fields = {
        "date": "2024-01-31",
        "code_client": "01",
        "fournisseur": "Atlas Bureau",
    }
    return _with_duplicates(
        random,
        rows
        + [
            {"num_facture": invoice_no, **shared_fields}
            for invoice_no in ("D1", "D2", "D3")
        ],
    )


def _fournisseur(random: Random) -> list[dict]:
    linked_suppliers = [
        {
            "fournisseur": f"Maillon {i * 7 % 12}",
            "tel_fournisseur": f"6000000{i}",
            "fax_fournisseur": f"6000000{i + 1}",
        }
        for i in range(12)
    ]
    name_variants = [
        {"fournisseur": name}
        for name in (" ", "\xa0", "Café\tNoir", "CAFÉ NOIR", "Sans facture")
    ]
    return _with_duplicates(
        random,
        linked_suppliers
        + name_variants
        + [{"fournisseur": name, **_random_contacts(random)} for name in SUPPLIERS * 2][
            :12
        ],
    )
