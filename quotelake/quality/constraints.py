"""Validate lake tables against the source database's constraints, which Parquet doesn't enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs, is_in
from quotelake.plans.current import registry_rows
from quotelake.sources.tables import Tables, create_literal_df, union_all


@dataclass(frozen=True)
class Constraint:
    """A constraint on the key formed by ``columns``, checked for rows matching the ``applies`` predicate.

    A key is valid if ``parent`` has a row with that id. Otherwise, up to ``allowed`` rows may have the key
    and each additional row is a violation. Foreign keys, check constraints and unique keys all share this
    representation, so they can be validated together in a single table scan.
    """

    name: str
    applies: str
    columns: tuple[str, ...] = ()
    parent: str = ""
    allowed: int = 0

    def claim(self, constraint_no: int, parent_no: int) -> str:
        """Return SQL for a row's key struct, which is null where the constraint doesn't apply.

        The constraint and its parent are encoded as integers to keep the struct small.
        """
        first_key, second_key = (
            f"CAST({column} AS BIGINT)" for column in (*self.columns, "0", "0")[:2]
        )
        fields = f"{constraint_no} AS constraint_no, {parent_no} AS parent_no, {first_key} AS id, {second_key} AS second_value"
        return f"IF({self.applies}, struct({fields}), NULL)"


def foreign_key(column: str, parent: str) -> Constraint:
    """Define a foreign key to a table, or to one kind of registry row given as ``registry.<kind>``."""
    return Constraint(column, f"{column} IS NOT NULL", (column,), parent)


def rule(name: str, condition: str) -> Constraint:
    """Define a check constraint, violated by rows where ``condition`` is false."""
    return Constraint(name, f"NOT ({condition})")


def accepted_values(column: str, *values: str) -> Constraint:
    """Define a check constraint that restricts a string column to ``values``."""
    return rule(column, is_in(column, values))


def unique(name: str, column: str, second_column: str = "0") -> Constraint:
    """Define a unique constraint on one or two integer columns."""
    return Constraint(name, "true", (column, second_column), allowed=1)


def unique_text(column: str) -> Constraint:
    """Define a unique constraint on a string column, compared using two 64-bit hashes. Nulls are ignored."""
    return Constraint(
        column,
        f"{column} IS NOT NULL",
        (f"xxhash64({column})", f"xxhash64(1, {column})"),
        allowed=1,
    )


def scope_to_kind(kind: str, *constraints: Constraint) -> list[Constraint]:
    """Restrict the constraints to one kind of registry row."""
    return [
        replace(
            constraint,
            name=f"{kind}.{constraint.name}",
            applies=f"kind = '{kind}' AND {constraint.applies}",
        )
        for constraint in constraints
    ]


_QUOTE_FK = foreign_key("quote_id", "quote_headers")
_CUSTOMER_FK = foreign_key("customer_id", "customer_records")

CONSTRAINTS = {
    "customer_records": [
        foreign_key("referrer_id", "customer_records"),
        accepted_values("person_type", "PF", "PJ"),
    ],
    "customer_addresses": [
        _CUSTOMER_FK,
        accepted_values(
            "address_type", "RESIDENCIA", "OBRA", "LITORAL", "CAMPO", "COMERCIAL"
        ),
    ],
    "quote_headers": [
        _CUSTOMER_FK,
        foreign_key("revises_id", "quote_headers"),
        foreign_key("seller_id", "registry.staff"),
        unique("quote_no", "quote_no"),
    ],
    "quote_items": [_QUOTE_FK, foreign_key("product_id", "registry.product")],
    "quote_phases": [_QUOTE_FK],
    "quote_stages": [_QUOTE_FK],
    "follow_ups": [
        _QUOTE_FK,
        accepted_values(
            "contact_type",
            "LIGACAO",
            "WHATSAPP",
            "EMAIL",
            "VISITA",
            "SHOWROOM",
            "REUNIAO",
        ),
    ],
    "quote_audit": [_QUOTE_FK],
    "instalments": [
        _QUOTE_FK,
        unique("receipt_instalment_no", "receipt_id", "instalment_no"),
    ],
    "payments": [foreign_key("instalment_id", "instalments")],
    "commissions": [
        _QUOTE_FK,
        accepted_values("commission_type", "VENDEDOR", "PARCEIRO", "3D", "SUPERVISOR"),
        rule("one_beneficiary", "(staff_id IS NULL) <> (partner_id IS NULL)"),
    ],
}

_UNIT_FK = foreign_key("unit_id", "registry.unit")
_CHANNEL_FK = foreign_key("channel_id", "registry.channel")
_PARTNER_FK = foreign_key("partner_id", "registry.partner")
_STAFF_FK = foreign_key("staff_id", "registry.staff")
_CATEGORY_FK = foreign_key("category_id", "registry.category")
_PHASE_FK = foreign_key("phase", "registry.phase")
_PAYMENT_FORM_FK = foreign_key("payment_form_id", "registry.payment_form")
_UNIQUE_CODE = unique_text("code")
_UNIQUE_TITLE = unique_text("title")

# Accepted subtypes for each kind of registry row.
_STAFF_ROLES = (
    "VENDEDOR",
    "SUPERVISOR",
    "PROJETISTA_3D",
    "MEDIDOR",
    "INSTALADOR",
    "GESTOR",
    "ADMINISTRATIVO",
)
_CHANNEL_GROUPS = (
    "ARQUITETOS",
    "CONSTRUTORAS",
    "INDICACAO_CLIENTE",
    "CANAL_PROPRIO",
    "OUTROS",
)
_PARTNER_TYPES = ("ESCRITORIO", "CONSTRUTORA")
_PHASE_GROUPS = ("ABERTO", "GANHO", "PERDIDO")
_UNITS_OF_MEASURE = ("UN", "M2", "ML", "M3", "H", "VB")

MASTER_DATA_CONSTRAINTS = {
    "registry": [
        *scope_to_kind("unit", _UNIQUE_CODE),
        *scope_to_kind(
            "staff", _UNIQUE_CODE, _UNIT_FK, accepted_values("subtype", *_STAFF_ROLES)
        ),
        *scope_to_kind(
            "channel", _UNIQUE_CODE, accepted_values("subtype", *_CHANNEL_GROUPS)
        ),
        *scope_to_kind(
            "partner",
            foreign_key("seller_id", "registry.staff"),
            accepted_values("subtype", *_PARTNER_TYPES),
        ),
        *scope_to_kind(
            "phase", _UNIQUE_TITLE, accepted_values("subtype", *_PHASE_GROUPS)
        ),
        *scope_to_kind("loss_reason", _UNIQUE_TITLE),
        *scope_to_kind("stage", _UNIQUE_TITLE),
        *scope_to_kind("room", _UNIQUE_TITLE),
        *scope_to_kind("category", _UNIQUE_TITLE),
        *scope_to_kind("supplier", _CATEGORY_FK),
        *scope_to_kind(
            "product",
            _UNIQUE_CODE,
            _CATEGORY_FK,
            foreign_key("supplier_id", "registry.supplier"),
        ),
        *scope_to_kind("product", accepted_values("subtype", *_UNITS_OF_MEASURE)),
        *scope_to_kind("payment_form", _UNIQUE_TITLE),
    ],
    "customer_records": [_UNIT_FK, _CHANNEL_FK, _PARTNER_FK],
    "quote_headers": [
        *(_UNIT_FK, _CHANNEL_FK, _PARTNER_FK, _PHASE_FK, _PAYMENT_FORM_FK),
        foreign_key("designer_id", "registry.staff"),
        foreign_key("supervisor_id", "registry.staff"),
        foreign_key("loss_reason_id", "registry.loss_reason"),
        rule("quote_type", "quote_type BETWEEN 1 AND 4"),
    ],
    "quote_items": [foreign_key("room_id", "registry.room")],
    "quote_phases": [_PHASE_FK],
    "quote_stages": [foreign_key("stage_id", "registry.stage")],
    "follow_ups": [_STAFF_FK],
    "instalments": [_PAYMENT_FORM_FK],
    "payments": [_PAYMENT_FORM_FK],
    "commissions": [_STAFF_FK, _PARTNER_FK],
}


def _get_parent_rows(current: Tables, parent: str) -> DataFrame:
    """Return the rows a foreign key can reference by ``id``. Phases are keyed by ``sort_order``."""
    table, _, kind = parent.partition(".")
    parent_df = registry_rows(current, kind) if kind else current[table]
    return (
        parent_df.selectExpr("CAST(sort_order AS BIGINT) AS id")
        if kind == "phase"
        else parent_df
    )


def check_constraints(
    current: Tables, constraints: Mapping[str, Sequence[Constraint]] = CONSTRAINTS
) -> DataFrame:
    """Count the violations of each constraint. ``constraints`` is keyed by table name.

    Keys are aggregated before the parent lookup, so a parent with many children contributes one row to the join.
    """
    table_constraints = [
        (table, constraint)
        for table in constraints
        for constraint in constraints[table]
    ]
    parents = sorted({constraint.parent for _, constraint in table_constraints})

    def extract_keys(table: str) -> DataFrame:
        key_exprs = (
            constraint.claim(
                table_constraints.index((table, constraint)),
                parents.index(constraint.parent),
            )
            for constraint in constraints[table]
        )
        return (
            current[table]
            .selectExpr(f"inline(array({', '.join(key_exprs)}))")
            .filter("constraint_no IS NOT NULL")
        )

    parent_ids = union_all(
        _get_parent_rows(current, parent).selectExpr(f"{parent_no} AS parent_no", "id")
        for parent_no, parent in enumerate(parents)
        if parent
    )
    unmatched_counts = (
        union_all(map(extract_keys, constraints))
        .groupBy("constraint_no", "parent_no", "id", "second_value")
        .count()
        .join(parent_ids, ["parent_no", "id"], "left_anti")
        .groupBy("constraint_no")
        .agg(*aliased_exprs(claimants="sum(count)", claims="count(*)"))
    )
    checks = create_literal_df(
        unmatched_counts.sparkSession,
        [
            (constraint_no, table, constraint.name, constraint.allowed)
            for constraint_no, (table, constraint) in enumerate(table_constraints)
        ],
        "constraint_no int, table_name string, constraint_name string, allowed int",
    )
    return (
        checks.join(unmatched_counts, "constraint_no", "left")
        .selectExpr(
            "table_name",
            "constraint_name",
            "coalesce(claimants - allowed * claims, 0) AS violations",
        )
        .selectExpr("*", "violations = 0 AS ok")
    )
