"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the corrupted codes and malformed JSON. Values are drawn from
small pools to produce many ties, duplicates and hot keys.
"""

import json
import math
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from cepmill import schemas
from tests.support import make_arrow_table, timestamp_at

HOT_CODE = "01310100"
CODES = [
    f"{sector}{suffix:03d}"
    for sector in ("01310", "01311", "01320", "20040", "20041", "99999")
    for suffix in (0, 1, 2, 10, 11, 12, 21, 100, 101, 110, 500, 999)
]
MALFORMED_KEYS = [
    "",
    "\\N",
    "01310-100",
    " 20040020",
    "0131010",
    "00000000",
    "00000123",
    "01310100\n",
]
UNUSABLE_CODES = [
    None,
    "",
    " ",
    "\\N",
    "00000000",
    "00000-123",
    "sem cep",
    "０１３１０１００",
    "999",
]
STREETS = [
    *(None, "", " ", "None", "ab", "b", "Rua 日本", "Rua 日光橋", 'Rua "A", 1\n\\'),
    *(
        "Rua D'Ávila",
        "RUA  D'ÁVILA ",
        "Rua Davila",
        "R. D'Ávila",
        "Rua Dvail",
        "Rua Çávila",
    ),
]
CITIES = [
    None,
    "",
    " \t",
    "None",
    "São Jão",
    "SAO JAO",
    "São  Jão ",
    "São Jão",
    "Tibergo",
]
STATES = [None, "", "SP", "SP", "SP", "sp ", "RJ", "None", "a/b=ç%"]
RANGES = [
    *(
        None,
        "",
        " ",
        "None",
        "km 9",
        "lado par",
        "LADO  ÍMPAR ",
        "até 499/500",
        "de 0 a 10",
    ),
    *(
        "de 501 a 1000 - lado par",
        "de 101/102 ao fim - lado ímpar",
        "de 9 a 3",
        "até 0",
    ),
    *(
        "até 1234567890",
        "de 1 a 999999999",
        "até 10 lado par",
        "- lado par",
        "até 5\u0085",
    ),
]
HOUSE_NUMBERS = [
    None,
    "",
    "s/n",
    "0",
    "7",
    "120 apto 12",
    "nº 500",
    "501-A",
    "1234567890",
    "１２",
]
NUMERIC_STRINGS = [
    *(None, "", "n/a", "None", "NaN", "-23,5", "0", "1" * 30, "-2.35e1", " -23.5 "),
    *("-23.5000000005", "-23.52", "-34", "-46.6", "-46.6", "-28.0", "-30.5"),
]
HOURS = [
    *("00:00:00.000000", "02:59:59.999999", "03:00:00.000000", "12:00:00.000000"),
    *("", "4:00:00.000000", "24:00:00.000000", "12:00:00", "12:00:60.000000"),
]
DAYS = [date(2023, 9, 28), date(2023, 10, 1), date(2023, 11, 30), date(2023, 12, 1)]
ORIGINS = [None, "None", "", "demo.crm.accounts", "Demo.CRM.Accounts", "démo.x.y"]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '"text"',
    "<html>",
    '{"cep":"0131',
    "{'cep':'1'}",
]
INVALID_JSON_OBJECTS += [
    '[{"cep":"01310100"}]',
    '{"cep":"01310100","ceps":[]} trailing',
    "{}{}",
    "{},{}",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate every table in the dataset and write it to `output_dir` as Parquet."""
    generator = _EdgeCaseGenerator(seed)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


class _EdgeCaseGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def free_text_places(self) -> list:
        return [(1, None, -23.5, -46.6)]

    def code(self) -> str:
        return self.one(HOT_CODE, self.choice(CODES), self.choice(CODES))

    def typed_code(self) -> str | None:
        code = self.code()
        variants = (
            f"CEP {code[:2]}.{code[2:5]}-{code[5:]}",
            code.lstrip("0"),
            f"{code}.0",
        )
        return self.one(code, code, *variants, self.choice(UNUSABLE_CODES))

    def point(self) -> tuple:
        spread = self.one(0, 1e-8, 0.004, 0.004, 0.05, 2)
        jittered = tuple(
            round(c + self.randint(-4, 4) * spread / 4, 9) for c in (-23.5, -46.6)
        )
        edge_case = self.one(
            (None, None), (-23.5, None), (0.0, 0.0), (-46.6, -23.5), (-34.0, -28.0)
        )
        return edge_case if self.random() < 0.2 else jittered

    def instant(self):
        return timestamp_at(
            self.one(0, 0, 0, 3600, 43_199, 86_400 * 14) + self.randrange(0, 90) / 2
        )

    def place(self) -> tuple:
        district = self.one(None, "", "Centro", "None")
        city, state = self.one(
            ("São Jão", "SP"), (self.choice(CITIES), self.choice(STATES))
        )
        return self.choice(STREETS), self.choice(RANGES), district, city, state

    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)

    def deliveries(self) -> list:
        def make_note() -> str:
            a, b = self.code(), self.code()
            filler = self.one("📦\n", "x" * 5000, "9", "-", "a")
            return self.one(None, f"pedido 1{a} {a[:5]}-{a[5:]}{filler}{b[:2]}.{b[2:]}")

        def make_row(delivery_id: int, raw_code: str | None) -> tuple:
            account_id = self.one(None, 1, self.randrange(130))
            channel = self.one(None, "", "web", "web")
            dropoff = (math.nan, -46.6) if delivery_id % 50 == 7 else self.point()
            timestamps = (
                self.one(None, *(self.instant() for _ in range(9))),
                self.instant(),
            )
            return (
                delivery_id,
                account_id,
                raw_code,
                self.typed_code(),
                channel,
                *dropoff,
                make_note(),
                *timestamps,
            )

        long_tail = [f"{self.randrange(10**6, 10**8):08d}" for _ in range(230)]
        raw_codes = [self.typed_code() for _ in range(500)] + long_tail
        return self.with_copies([make_row(i, code) for i, code in enumerate(raw_codes)])

    def accounts(self) -> list:
        def make_row(account_id: int) -> tuple:
            street, _, _, city, state = self.place()
            codes = self.typed_code(), self.typed_code()
            return account_id, *codes, street, self.choice(HOUSE_NUMBERS), city, state

        return [make_row(account_id) for account_id in range(-5, 120)]

    def pickup_points(self) -> list:
        numeric_codes = [
            self.one(None, 0, -1, *(int(self.code()) for _ in range(9)))
            for _ in range(40)
        ]
        return [
            (point_id, "Loja", code, 1.0) for point_id, code in enumerate(numeric_codes)
        ]

    def source_specs(self) -> list:
        return [
            (1, "postal_code", "demo", "logistics", "deliveries", 2),
            (2, "cep", "demo", "crm", "accounts", 2),
            (3, "cep", "other", "crm", "accounts", 1),
            (4, "cep_number", "demo", "logistics", "pickup_points", 1),
            (5, "cep_float", "demo", "logistics", "pickup_points", 0),
            (6, "CEP", "demo", "crm", "accounts", 0),
            (7, "cep", "demo", "crm", "../accounts", 0),
        ]

    def lookup_requests(self) -> list:
        def make_spec() -> dict | str | None:
            keys = ("campo_cep", "projeto", "dataset", "nome_tabela")
            spec = dict(zip(keys, self.choice(self.source_specs())[1:]))
            return self.one(
                spec, spec, spec, spec | {self.choice(keys): None}, None, "text"
            )

        def make_list_element():
            edge_case = self.one(
                None, "None", True, [1, 2.5], {"a": "é"}, *MALFORMED_KEYS
            )
            return self.one(self.code(), self.code(), int(self.code()), edge_case)

        def make_body() -> str | None:
            codes = [make_list_element() for _ in range(self.randrange(6))]
            list_request = {"tabela_origem": self.choice(ORIGINS), "ceps": codes}
            edge_case = self.one(
                {}, {"ceps": codes}, {"CEPS": codes}, {"ceps": '["1"]'}, {"ceps": None}
            )
            table_request = {"tabela_bq": make_spec()}
            payload = self.one(
                list_request,
                list_request,
                list_request,
                table_request,
                list_request | table_request,
                edge_case,
            )
            body = json.dumps(payload, indent=self.one(None, 1))
            return self.choice(INVALID_JSON_OBJECTS) if self.random() < 0.15 else body

        content_types = [None, "Application/JSON", "application/json; charset=utf-8"]
        content_types += ["application/json"] * 20
        return [
            (
                request_id,
                self.choice(content_types),
                make_body(),
                self.instant(),
                self.one(None, self.instant()),
            )
            for request_id in range(150)
        ]

    def postal_directory(self) -> list:
        """Generate records from a fixed seed so that other tables can match them."""
        generator = _EdgeCaseGenerator(0)
        codes = [
            HOT_CODE,
            *generator.sample([code for code in CODES if code != HOT_CODE], 45),
        ]
        return self.with_copies(
            [
                (code, *generator.place(), *generator.choices(NUMERIC_STRINGS, k=2))
                for code in codes
            ]
        )

    def directory_responses(self) -> list:
        def make_body(code: str) -> str | None:
            record = {
                "cep": self.one(code, code, self.code()),
                "logradouro": self.one("Rua Ç", "Rua Ç", "Rua Ç", None, "None", 12),
                "cidade": self.one(
                    *[{"ddd": 1, "nome": "Tibergo"}] * 9, None, {}, "Tibergo"
                ),
                "estado": {"sigla": self.choice(STATES)},
                "latitude": self.one(-23.25, self.choice(NUMERIC_STRINGS)),
            }
            not_found = self.one(
                "{}", '{"cep":null,"bairro":"Centro"}', '{"message":"slow down"}'
            )
            return self.one(
                json.dumps(record),
                json.dumps(record),
                not_found,
                self.choice(INVALID_JSON_OBJECTS),
            )

        def make_row(response_id: int) -> tuple:
            code = self.one(*[self.code()] * 9, self.choice(MALFORMED_KEYS))
            run_id = self.one(1, 1, 2, 3, 4)
            http_status = self.one(*[200] * 7, 429, 500, None)
            return (
                response_id,
                run_id,
                code,
                http_status,
                make_body(code),
                self.instant(),
            )

        return [make_row(response_id) for response_id in range(300)]

    def gazetteer(self) -> list:
        places = {}
        for code, street, _, _, city, *_ in self.postal_directory():
            query = f"{code} {street or ''} {city or ''}"
            text = self.one(
                query, query, query.upper(), f" {query.lower()}\t", f"{query}x"
            )
            latitude = self.one(-23.5, -23.1234567895, -23.505, 1e30, 40.0)
            places[text, self.randrange(1, 4)] = latitude, -46.6
        return self.with_copies([(*key, *point) for key, point in places.items()])

    def addresses(self) -> list:
        fields_by_code = {
            code: tuple(fields) for code, *fields, _, _ in self.postal_directory()
        }

        def make_row(code: str) -> tuple:
            fields = self.one(self.place(), fields_by_code.get(code, self.place()))
            point = [
                None if value is None else Decimal(str(value)) for value in self.point()
            ]
            return (
                code,
                *fields,
                *point,
                self.one(True, False),
                self.choice(DAYS),
                self.choice(HOURS),
            )

        codes = {HOT_CODE, *self.sample(CODES, 40), *MALFORMED_KEYS[2:]}
        return [make_row(code) for code in sorted(codes)]

    def invalid_codes(self) -> list:
        codes = [None, *MALFORMED_KEYS[:4], *self.sample(CODES, 20)]
        return self.with_copies(
            [tuple(map(self.choice, (codes, ORIGINS, DAYS, HOURS))) for _ in range(50)]
        )

    def match_reviews(self) -> list:
        return [
            (
                review_id,
                self.randrange(-5, 130),
                self.code(),
                self.one(None, True, False),
            )
            for review_id in range(100)
        ]
