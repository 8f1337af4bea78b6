"""Two complete synthetic source datasets: one covering the source's edge cases, and one with clean data."""

import random
from datetime import datetime, timedelta

from quotelake.sources.schemas import source_schema
from tests.support.rows import REQUIRED_DEFAULTS, Rows

# Synthetic test values: name spelling variants, partner notes, and amount strings with assorted formatting errors.
_NAMES = (
    *(
        "José Ávila",
        " JOSE  AVILA ",
        "José Ávila",
        "josé\távila",
        "\tJosé Ávila",
        "José\r\nÁvila",
    ),
    *(
        "Łukasz Søren",
        "Lukasz Soren",
        "ŁUKASZ SØREN",
        "Nguyễn",
        "NGUYEN",
        "İpek",
        "ipek",
        "",
        "  ",
        "Zoë 🙂",
        "O'Neil",
    ),
)
_OBJECTIVES = (
    *(
        "Indicação: Ateliê Sul. Cozinha",
        "Indicação:  Ateliê . x",
        "Indicação: sem ponto",
        "Indicação:Junto.",
    ),
    *(
        "Indicação: . Indicação: Dois\nLinhas.",
        " Indicação: Não.",
        "indicação: Não.",
        "Indicacao: Não.",
        "",
        "Sala",
    ),
)
_MONEY_TEXTS = (
    *(
        "1.234,56",
        "7315.40",
        "88,125",
        "-88,125",
        " 10,00 ",
        "\t5\n",
        "+3",
        ",5",
        "5,",
        "1e3",
        "1,5E-2",
        "0,004",
    ),
    *(
        "999.999.999.999,99",
        "999.999.999.999,995",
        "1.000.000.000.000",
        "R$ 4,00",
        "1,2,3",
        "1 000",
        "-",
        "NaN",
    ),
    *("", "(criação)", "(Criação)", "a combinar", "١٢٣", "12d", "🙂", "～"),
)
_AMOUNTS = (
    *(
        "0",
        "0",
        "0.05",
        "0.06",
        "100",
        "100.05",
        "99.94",
        "-50",
        "20000",
        "20000.01",
        "70000",
        "200000",
    ),
    *("400000", "400000.01", "999999999999.99"),
)
_EDGE_TIMES = (
    *(
        "2019-02-28 08:00",
        "2020-12-31 23:59:59",
        "2021-01-01",
        "2023-02-28",
        "2024-02-29 12:00",
        "2024-08-31 23:59:59",
    ),
    *(
        "2025-01-01",
        "2025-06-30 18:00",
        "2025-06-30 18:00:00.5",
        "2025-08-01",
        "2026-03-08 02:30",
        "2026-08-30 18:00",
    ),
    *("2026-09-01 09:00", "2026-09-04 18:00"),
)
_NEAR_PLACEHOLDER = ("1900-01-01", "1899-12-31", "1900-01-02")
_SUBTYPES = {
    "unit": (None,),
    "staff": ("VENDEDOR", "VENDEDOR", "SUPERVISOR", "PROJETISTA_3D", "MEDIDOR"),
    "channel": (
        "ARQUITETOS",
        "CONSTRUTORAS",
        "INDICACAO_CLIENTE",
        "CANAL_PROPRIO",
        "OUTROS",
        "N/D",
    ),
    "partner": ("ESCRITORIO", "CONSTRUTORA"),
    "phase": ("ABERTO", "GANHO", "PERDIDO"),
    **dict.fromkeys(
        ("loss_reason", "stage", "room", "category", "supplier", "payment_form"),
        (None,),
    ),
    "product": ("M2", "UN"),
}
_MEMBERS_PER_KIND = 10
_ID_COUNTS = {
    "registry": len(_SUBTYPES) * _MEMBERS_PER_KIND,
    "customer_records": 90,
    "quote_headers": 600,
}
_CHILD_IDS = 900


def make_edge_case_source(seed: int = 7) -> dict[str, Rows]:
    """Generate random tables with nulls, duplicates, late versions, ties, boundary values, skew, orphans and cycles."""
    rng = random.Random(seed)

    def make_sampler(*choices):
        return lambda: rng.choice(choices)

    def sample_timestamp():
        if rng.random() < 0.3:
            return datetime.fromisoformat(rng.choice(_EDGE_TIMES))
        return datetime(2020, 10, 1) + timedelta(
            days=rng.randrange(2160), seconds=rng.random() * 86400
        )

    def make_foreign_key_sampler(parent_count):
        return lambda: (
            1
            if rng.random() < 0.3
            else rng.randint(1, parent_count + parent_count // 20)
        )

    def make_registry_id_sampler(kind):
        first_id = list(_SUBTYPES).index(kind) * _MEMBERS_PER_KIND + 1
        return lambda: (
            first_id
            if rng.random() < 0.4
            else first_id + rng.randrange(-1, _MEMBERS_PER_KIND + 1)
        )

    samplers_by_type = {
        "timestamp_ntz": sample_timestamp,
        "date": lambda: sample_timestamp().date(),
        "boolean": make_sampler(True, False),
        "smallint": lambda: rng.randint(1, 7),
        "bigint": lambda: rng.randint(1, 400),
        "decimal(14,2)": lambda: (
            rng.choice(_AMOUNTS)
            if rng.random() < 0.5
            else rng.randrange(50_000_000) / 100
        ),
        "decimal(12,3)": make_sampler("1", "2.125"),
        "decimal(5,2)": make_sampler("0", "0.75", "1", "5.55"),
        "string": make_sampler("", " ", "Sul", "sul", "Água", "Zona"),
    }
    samplers_by_column = {
        **{f"{kind}_id": make_registry_id_sampler(kind) for kind in _SUBTYPES},
        **dict.fromkeys(
            ("seller_id", "designer_id", "supervisor_id"),
            make_registry_id_sampler("staff"),
        ),
        **dict.fromkeys(
            ("customer_id", "referrer_id"),
            make_foreign_key_sampler(_ID_COUNTS["customer_records"]),
        ),
        **dict.fromkeys(
            ("quote_id", "revises_id"),
            make_foreign_key_sampler(_ID_COUNTS["quote_headers"]),
        ),
        "instalment_id": make_foreign_key_sampler(_CHILD_IDS),
        "full_name": lambda: (
            rng.choice(_NAMES) if rng.random() < 0.5 else f"Nome {rng.randrange(30)}"
        ),
        "objective": make_sampler(*_OBJECTIVES),
        "old_text": make_sampler(*_MONEY_TEXTS),
        "new_text": make_sampler(*_MONEY_TEXTS),
        "field_name": make_sampler(
            "vl_total_liquido",
            "vl_total_liquido",
            "vl_desconto",
            "vl_total_bruto",
            "VL_DESCONTO",
        ),
        "code": make_sampler("MEASURE", "INSTALL", "REWORK", "N/D"),
        "quote_type": make_sampler(1, 1, 1, 1, 1, 1, 1, 2, 4),
        "phase": make_sampler(0, 1, 3, 5, 6, 6, 6, 7, 7),
        "person_type": make_sampler("PF", "PJ", "pf"),
        "address_type": make_sampler("OBRA", "CAMPO", "Obra", "RESIDÊNCIA"),
        "contact_type": make_sampler("EMAIL", "VISITA", "LIGAÇÃO"),
        "commission_type": make_sampler(
            "VENDEDOR", "PARCEIRO", "3D", "SUPERVISOR", "vendedor"
        ),
        "competence": make_sampler(
            "2024-02",
            "2019-12",
            "2026-09",
            "2024-13",
            "2024-2",
            "02/2024",
            "2024-02\n",
            " 2024-02",
        ),
        "entered_at": lambda: (
            sample_timestamp()
            if rng.random() < 0.9
            else rng.choice(("2026-09-04 23:00", "2028-03-01"))
        ),
        "finished_at": lambda: (
            sample_timestamp() if rng.random() < 0.8 else rng.choice(_NEAR_PLACEHOLDER)
        ),
        "loaded_at": make_sampler(
            "2025-01-01 02:00", "2025-09-01 02:00", "2026-01-01", "2026-03-01 02:00"
        ),
    }

    def make_row_version(table: str, key: int, version: int) -> dict:
        row = {}
        for field in source_schema(table):
            is_optional = field.name not in (
                *REQUIRED_DEFAULTS[table],
                "updated_at",
                "loaded_at",
            )
            if not is_optional or rng.random() > (
                0.85 if "cancelled" in field.name else 0.25
            ):
                row[field.name] = samplers_by_column.get(
                    field.name, samplers_by_type[field.dataType.simpleString()]
                )()
        if table == "registry":
            kind = list(_SUBTYPES)[(key - 1) // _MEMBERS_PER_KIND]
            row |= {"kind": kind, "subtype": rng.choice((*_SUBTYPES[kind] * 3, None))}
        # Row versions usually increase with load time, but some simulate late-arriving data.
        load_month = (
            int(row["loaded_at"][:7].replace("-", "")) if rng.random() < 0.9 else 202501
        )
        return row | {
            "id": key,
            "row_version": load_month * 10**9 + rng.randrange(10**4) * 10 + version,
        }

    tables = {}
    for table in REQUIRED_DEFAULTS:
        keys = range(1, _ID_COUNTS.get(table, _CHILD_IDS) + 1)
        rows = [
            make_row_version(table, key, version)
            for key in keys
            for version in range(rng.choice((1, 1, 2, 3)))
        ]
        noop_updates = [
            row
            | {"row_version": row["row_version"] + 10**12, "loaded_at": "2026-06-01"}
            for row in rows[::25]
        ]
        rows += noop_updates + rng.sample(rows, len(rows) // 10)
        tables[table] = rng.sample(rows, len(rows))
    return tables


def make_clean_source() -> dict[str, Rows]:
    """Build a valid dataset of four quotes over two years that passes every silver and gold check."""
    won_in_2024 = "2024-03-10 09:00"
    won_in_2025 = "2025-02-01 09:00"
    return {
        "registry": [
            dict(id=1, kind="unit"),
            dict(id=2, kind="staff", subtype="VENDEDOR", unit_id=1),
            dict(id=3, kind="product", category_id=6),
            dict(id=4, kind="stage"),
            dict(id=5, kind="payment_form"),
            dict(id=6, kind="category"),
            dict(id=7, kind="channel", subtype="ARQUITETOS"),
            *(
                dict(id=10 + phase, kind="phase", sort_order=phase)
                for phase in range(1, 8)
            ),
        ],
        "customer_records": [
            dict(full_name="Ana Sá"),
            dict(full_name="ANA SA"),
            dict(full_name="Bia"),
        ],
        "customer_addresses": [dict(district="Sul", postcode="01000-000")],
        "quote_headers": [
            dict(
                quote_no=1, channel_id=7, phase=6, finished_at=won_in_2024, seller_pct=1
            ),
            dict(
                quote_no=2,
                channel_id=7,
                phase=7,
                finished_at="2024-05-01",
                customer_id=2,
            ),
            dict(
                quote_no=3,
                channel_id=7,
                phase=6,
                finished_at=won_in_2025,
                customer_id=3,
                registered_at="2025-01-05",
            ),
            dict(quote_no=4, channel_id=7, phase=1, registered_at="2025-03-15"),
        ],
        "quote_items": [dict(quote_id=quote_id) for quote_id in (1, 2, 3, 4)],
        "quote_phases": [
            dict(quote_id=1),
            dict(quote_id=1, phase=6, entered_at=won_in_2024),
            dict(quote_id=2, phase=7, entered_at="2024-05-01"),
            dict(quote_id=3, phase=6, entered_at=won_in_2025),
            dict(quote_id=4, entered_at="2025-03-15"),
        ],
        "quote_stages": [dict(quote_id=1)],
        "follow_ups": [dict(quote_id=1)],
        "quote_audit": [dict(new_text="100,00")],
        "instalments": [
            dict(quote_id=1, is_paid=True),
            dict(quote_id=3, receipt_id=2, due_on="2025-03-01"),
        ],
        "payments": [dict(instalment_id=1)],
        "commissions": [dict(quote_id=1, staff_id=2)],
    }
