"""Generate a synthetic warehouse of dirty but schema-valid data.

Columns are sampled independently from small value sets, producing ties, duplicates, conflicting records and many
boundary values. Any nullable column may contain nulls, and the data is skewed toward one subscriber and one MSISDN.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linecycle.functions.spans import to_ymd
from linecycle.sources.schemas import TABLES

NULL_FRACTION = 0.06
DUPLICATE_FRACTION = 0.05
NON_NULLABLE_COLUMNS = {
    "subscriber_month": [
        "row_id",
        "subscriber_id",
        "period",
        "service",
        "movement",
        "movement_type",
    ],
    "recharge": ["event_id", "subscriber_id", "ts", "load_ymd"],
    "package_sale": ["sale_id", "subscriber_id", "ts"],
    "voice_day": ["ymd"],
    "data_day": ["ymd"],
    "bill": ["bill_id", "subscriber_id", "bill_ts"],
    "model_score": [
        "score_id",
        "model",
        "subscriber_id",
        "period",
        "pred_ymd",
        "prediction",
        "version",
    ],
    "port_event": ["port_id", "msisdn"],
    "line_event": ["entry_id", "kind", "ts"],
    "balance_expiry": ["period"],
    "dealer": ["dealer_key"],
    "offer_catalog": ["offer_key", "kind", "name"],
}
TABLES_WITH_EXACT_DUPLICATES = ("voice_day", "data_day", "port_event", "balance_expiry")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

MOVEMENT_TYPES = {
    "ACTIVACION": [
        "GROSS ADDS NUEVA",
        "GROSS ADDS PORTACION",
        *["GROSS ADDS MIGRACION"] * 2,
        "ACTIVACION NO GROSS",
    ],
    "PERMANECE": [*["PERMANECE"] * 5, "PERMANECE NO GROSS"],
    "DESCONEXION": [
        *["CHURN PORTACION", "CHURN MIGRACION"] * 2,
        "CHURN INACTIVIDAD",
        "CHURN VOLUNTARIO",
        "CHURN FRAUDE",
    ],
}
TOPICS = {
    "ticket": ["QUEJA", "PETICIÓN", "CONSULTAS", "PETICION"],
    "rival_call": ["ALFA", "OWN"],
    "called_rival": ["ALFA", "OWN"],
    "rival_sms": ["OFERTA", "oferta"],
    "campaign_call": ["salida_migra", "entrada_migra", "MIGRA", "cobro"],
    "lead": ["MIGRAS", "UPSELLING"],
    "retention": [None],
    "protected": [None],
    "discount": ["10%", "mitad"],
    "port_code": [None],
    "second_line": [None],
    "device": ['Teléfono "5"', "módem, negro", ""],
    "bureau": [
        "01 Riesgo Bajo",
        "02 Riesgo Medio",
        "03 Riesgo Medio-Alto",
        "04 Riesgo Alto",
        "Sin Buro",
        "otro",
    ],
    "app_login": [None],
    "registry": ["OWN", "DELTA"],
}
PLAN_NAMES = [
    "Plan XS",
    "plan s",
    "AA 25 GB",
    "Plan M Ili_GB",
    "Ilim GB L",
    "Plan L",
    "Plan XL",
    "móvil",
    "Básico",
]
NOTES = [
    "",
    "NULL",
    "  ",
    'dijo "no"; colgó',
    "a\\",
    '\\"',
    "uno\ndos",
    "uno\r\ndos\r",
    "📵 señal",
    "#1",
    '""',
]


def write_dirty_warehouse(output_dir: Path, seed: int, lines: int = 150) -> str:
    """Write all tables as Parquet files under ``output_dir`` and return its path."""
    generator = _RowGenerator(seed, lines)
    row_counts = {
        "subscriber_month": 25 * lines,
        "recharge": 15 * lines,
        "package_sale": 12 * lines,
        "voice_day": 40 * lines,
        "data_day": 30 * lines,
        "bill": 10 * lines,
        "model_score": 14 * lines,
        "port_event": 4 * lines,
        "line_event": 30 * lines,
        "balance_expiry": 4 * lines,
        "dealer": 30,
        "offer_catalog": 24,
    }
    for name, num_rows in row_counts.items():
        columns = [column.split() for column in TABLES[name].split(",")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(generator.table(name, num_rows), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _RowGenerator:
    """Seeded random row generator that dispatches to the method named after each table."""

    def __init__(self, seed: int, lines: int) -> None:
        self.random = random.Random(seed)
        self.lines = lines

    def table(self, name: str, num_rows: int) -> list[dict]:
        make_row: Callable[[int], dict] = getattr(self, name)
        rows = [
            self.with_nulls(make_row(row_id), NON_NULLABLE_COLUMNS[name])
            for row_id in range(1, num_rows + 1)
        ]
        if name in TABLES_WITH_EXACT_DUPLICATES:
            rows += self.random.sample(rows, int(num_rows * DUPLICATE_FRACTION))
        elif name not in ("dealer", "offer_catalog"):
            duplicates = self.random.sample(rows, int(num_rows * DUPLICATE_FRACTION))
            rows += [
                {**row, NON_NULLABLE_COLUMNS[name][0]: row_id}
                for row_id, row in enumerate(duplicates, num_rows + 1)
            ]
        return self.random.sample(rows, len(rows))

    def with_nulls(self, row: dict, required: list[str]) -> dict:
        return {
            name: value
            for name, value in row.items()
            if name in required or self.random.random() > NULL_FRACTION
        }

    def pick(self, *values):
        return self.random.choice(values)

    def line(self) -> int:
        return 1 if self.random.random() < 0.1 else self.random.randint(1, self.lines)

    def number(self) -> int:
        return 9_000 + self.line()

    def day(self) -> date:
        return date(2024, 4, 1) - timedelta(
            days=self.random.randrange(self.pick(70, 70, 130, 460))
        )

    def moment(self) -> datetime:
        time = self.pick(
            "00:00",
            "00:00",
            "00:00:00.000001",
            "09:00",
            "12:00",
            "12:30",
            "18:00",
            "23:59:59.999999",
        )
        return datetime.fromisoformat(f"{self.day()} {time}")

    def period(self) -> int:
        return self.pick(202309, 202310, 202311, *[202312, 202401, 202402, 202403] * 2)

    def service(self) -> str:
        return self.pick("Prepaid", "Postpaid")

    def operator(self) -> str | None:
        return self.pick(
            "ALFA", "BETA", "GAMA", "DELTA", "SIGMA", "OWN", "alfa ", None, None
        )

    def volume(self) -> int | None:
        return self.pick(
            0,
            524_288,
            1_048_576,
            4_999_999,
            5_000_000,
            15_000_000,
            200_000_000,
            1_005_000_000,
            None,
        )

    def subscriber_month(self, row_id: int) -> dict:
        line_id = self.line()
        movement = self.pick(*MOVEMENT_TYPES)
        return dict(
            row_id=row_id,
            subscriber_id=line_id,
            period=self.period(),
            service=self.service(),
            movement=self.pick(*[movement] * 15, *MOVEMENT_TYPES),
            movement_type=self.pick(*MOVEMENT_TYPES[movement]),
            state=self.pick("Active", "Active", "Active", "Suspended", "Termination"),
            msisdn=self.pick(*[9_000 + line_id] * 60, self.number()),
            client_key=self.pick(
                *[700 + line_id // 2] * 12,
                900 + line_id // 6 if line_id % 12 < 6 else -1,
                -2,
            ),
            dealer_key=self.random.randint(-2, 32),
            plan_key=self.random.randint(-2, 26),
            start_date=self.moment(),
            end_date=self.pick(
                self.moment(), self.moment() if movement == "DESCONEXION" else None
            ),
            port_origin=self.operator(),
            port_destination=self.operator(),
            revenue=self.pick(0, 30_000, 45_000),
            bill_cycle=self.pick(
                "Ciclo 01", "Ciclo 05", "C25-2015", "10/20", "25", "especial"
            ),
            rfm_segment=self.pick(
                "1.0 Nuevo", "2.1 Fiel", "3", "4.1 Dormido", "5", " 1", ""
            ),
            free_wallet=self.pick(0, 20, 20.5),
            client_region=self.pick(
                "Capital D.C.",
                "Capital, D.C.",
                "Valdora",
                "VALDORA",
                "Peñalta",
                "Ilmeria",
            ),
            client_gender=self.pick("M", "f", "F", ""),
            client_flagged=self.pick(*[0] * 40, 1, 2),
            id_kind=self.pick("CEDULAS_NORMAL", "CEDULAS_FAKE"),
        )

    def recharge(self, row_id: int) -> dict:
        ts = self.moment()
        return dict(
            event_id=row_id,
            subscriber_id=self.line(),
            ts=ts,
            amount=self.pick(
                0, 1.5, 1_000, 3_000, 5_000, -5_000, 10_000, 15_000, 60_000
            ),
            service=self.pick("Prepaid", self.service()),
            load_ymd=to_ymd(ts + timedelta(days=self.pick(0, 0, 1, 20, -1))),
        )

    def package_sale(self, row_id: int) -> dict:
        ts = self.moment()
        return dict(
            sale_id=row_id,
            subscriber_id=self.line(),
            ts=ts,
            package_key=self.random.randint(1, 28),
            package=self.pick(
                "Mixto 3 dias 600MB",
                "Mixto 3 dias 600MB ",
                "Súper mixto " + "largo " * 6,
                "Voz",
                "voz",
            ),
            price=self.pick(0, 3_500, -3_500, 8_000),
            expires=ts
            + timedelta(days=self.pick(1, 3, 3, 30), microseconds=self.pick(0, 0, 1)),
            channel=self.pick("APP", "app", "USSD", "Tienda", "PORTAL", None),
            service=self.pick("Prepaid", self.service()),
        )

    def voice_day(self, row_id: int) -> dict:
        return dict(
            subscriber_id=self.line(),
            ymd=to_ymd(self.day()),
            service=self.service(),
            direction=self.pick("SALIENTE", "SALIENTE", "ENTRANTE", "saliente"),
            duration=self.pick(0, 0.25, 0.5, 1, 12.75),
            **{
                name: self.pick(0, 0, 1, 7)
                for name in ("calls", "normal_calls", "error_calls")
            },
        )

    def data_day(self, row_id: int) -> dict:
        networks = (
            "own_4g",
            "own_3g",
            "alfa_3g",
            "beta_3g",
            "beta_4g",
            "gama_3g",
            "other_3g",
        )
        return dict(
            subscriber_id=self.line(),
            ymd=to_ymd(self.day()),
            service=self.service(),
            bytes_total=self.pick(self.volume(), self.volume(), 0, 5_025_000_000),
            department=self.pick("Valdora", "Peñalta", None),
            municipality=self.pick("Alto", "alto"),
            **{network: self.volume() for network in networks},
        )

    def bill(self, row_id: int) -> dict:
        return dict(
            bill_id=row_id,
            subscriber_id=self.line(),
            bill_ts=self.moment(),
            bill_no=self.pick(1, 1, 2),
            debt=self.pick(0, 30_000, 31_000, 45_000),
            long_distance=self.pick(0, 1_000),
            paid=self.pick(0, -15_000, -30_000, 500),
            balance=self.pick(0, 0, 15_000),
            pay_ts=self.moment(),
            days_late=self.pick(-3, 0, 1),
            state=self.pick("Pagada", "Abierta|vencida"),
        )

    def model_score(self, row_id: int) -> dict:
        return dict(
            score_id=row_id,
            model=self.pick("quality", "quality", "topup", "topup", "gross_churn"),
            subscriber_id=self.line(),
            period=self.period(),
            pred_ymd=to_ymd(self.day()),
            prediction=self.pick(0, 0, 1),
            version=self.pick("V2", "V2.1", "V2.1", "v2.1"),
            probability=self.pick(
                0.1, 0.3, 10.09, 30.07, 50.05, 85, 85.5, 100, 999, -1
            ),
            amount=self.pick(500, 1_000, 1_000.5, 5_000, 9_999, 10_000, 10_001),
            dealer_key=self.random.randint(-2, 32),
            start_ymd=to_ymd(self.day()),
        )

    def port_event(self, row_id: int) -> dict:
        operators = ("OWN", "OWN", "RED ALFA", "Red Alfa", "GAMA S.A.", "DELTA")
        return dict(
            port_id=row_id,
            msisdn=self.pick(*[self.number()] * 9, self.random.randint(1, 15)),
            created=self.moment() - timedelta(days=self.pick(0, 0, 0, 100, 100, 800)),
            holder=self.pick(*operators),
            donor=self.pick(*operators),
        )

    def line_event(self, row_id: int) -> dict:
        rare_kinds = ("protected", "second_line")
        kind = self.pick(
            *TOPICS,
            *[kind for kind in TOPICS if kind not in rare_kinds] * 6,
            *["ticket", "rival_call"] * 8,
        )
        logins = [
            f"57{self.number()}",
            f"+50{self.number()}",
            f"57{self.number()}\n",
            "57" + "9" * 19,
            "57",
            "57٩٠٠١",
        ]
        details_by_kind = {
            "ticket": ["PORTABILIDAD", "LLAMADA TRANSFERIDA A OTRA ÁREA", "COBERTURA"],
            "campaign_call": ["Si", "Si", "Yes", "si"],
            "app_login": logins,
        }
        return dict(
            entry_id=row_id,
            kind=kind,
            ts=self.moment(),
            subscriber_id=self.line(),
            msisdn=self.number(),
            other_id=self.line(),
            topic=self.pick(*TOPICS[kind]),
            detail=self.pick(*details_by_kind.get(kind, [None])),
            seconds=self.pick(0, 119, 120, 121, 150, 333),
            note=self.pick(*NOTES),
        )

    def balance_expiry(self, row_id: int) -> dict:
        id_suffix = self.pick(
            ".0", ".0", "'", " ", "\n", ".5'", ".500", ".51'", ".499", "", "  ", "E+09"
        )
        return dict(
            period=self.period(),
            subs_id=self.pick(
                *[f"{self.line()}{id_suffix}"] * 20,
                "",
                "#N/D",
                "-12.0",
                " 12.0",
                "1" * 16,
                "1" * 17,
            ),
            pre_balance=self.pick(0, -1_000, -1_000, -5_000, -10_000, -10_001, 1_000),
            charge=self.pick(0, 9, 10, 200, 500, 950, 1_000, 5_000, -1_000),
        )

    def dealer(self, row_id: int) -> dict:
        return dict(
            dealer_key=-2 if row_id == 1 else row_id,
            dealer_name=self.pick(
                "Ñandú", "zeta", "Zeta", "Zeta ", 'La "Uno", SAS', *"ABCDEFGHIJKL", None
            ),
            channel=self.pick(
                "Tiendas",
                "tiendas ",
                "E-Dealers",
                "Ventas Online",
                "Kioscos",
                "Outbound",
                "Cadenas",
            ),
            subchannel=self.pick("Propio", "Aliado", None),
            region=self.pick("Regional Norte", "Regional Sur", "-2", None),
            city=self.pick("Alto", ""),
            store=f"Punto {row_id}",
        )

    def offer_catalog(self, row_id: int) -> dict:
        return dict(
            offer_key=row_id,
            kind=self.pick("plan", "package"),
            name=PLAN_NAMES[row_id % len(PLAN_NAMES)],
            commercial_type=self.pick(
                *["Mobile"] * 6, "MOBILE", "Mobile ", "Broadband", "b2b"
            ),
            price=self.pick(0, 30_000, 45_000),
            code=self.pick(7000, 7001, 7010, 7018, 7019),
            duration=self.pick(1, 3, 30, None),
        )
