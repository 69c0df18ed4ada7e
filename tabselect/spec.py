"""The registry table specification: column roles and attribute order.

No operator hard-codes a column name; they all read a :class:`TableSpec`.
``REGISTRY`` is the spec of the death-registry extracts this library was
built for.  ``spec_from_roles`` checks a column-role table against it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    """Roles of a labelled table's columns.

    ``numeric``, ``flags``, ``onehot`` and ``frequency`` list the attributes
    of each encoding block in feature order; together they number the
    attributes of a subset mask.  ``dates`` maps a raw date column to its
    derived (year, month) attributes; ``codes`` maps a raw code column to its
    derived group attribute.  ``months`` lists the one-hot attributes that
    keep the token ``9`` (September).
    """

    label: str
    classes: tuple[str, ...]
    age: str
    numeric: tuple[str, ...]
    flags: tuple[str, ...]
    onehot: tuple[str, ...]
    frequency: tuple[str, ...]
    dates: dict[str, tuple[str, str]] = field(default_factory=dict)
    codes: dict[str, str] = field(default_factory=dict)
    months: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    clean_required: tuple[str, ...] = ()
    keep_roles: tuple[str, ...] = ("numeric", "flag", "categorical", "frequency", "date_dmy", "code", "target")

    @property
    def attributes(self) -> tuple[str, ...]:
        """All attributes in mask order."""
        return self.numeric + self.flags + self.onehot + self.frequency

    def role_of(self, attribute: str) -> str:
        if attribute in self.numeric:
            return "numeric"
        if attribute in self.flags:
            return "flag"
        if attribute in self.onehot:
            return "onehot"
        if attribute in self.frequency:
            return "frequency"
        raise KeyError(attribute)

    def with_classes(self, classes: tuple[str, ...]) -> "TableSpec":
        return replace(self, classes=tuple(classes))


# The 50 raw columns of a registry extract, in their stored order.
REGISTRY_COLUMNS = (
    "TIPOBITO", "DTOBITO", "NATURAL", "CODMUNNATU", "DTNASC", "idade_obito_anos", "SEXO",
    "RACACOR", "ESTCIV", "ESC", "ESC2010", "SERIESCFAL", "OCUP", "CODMUNRES", "LOCOCOR",
    "CODESTAB", "ESTABDESCR", "CODMUNOCOR", "ASSISTMED", "EXAME", "CIRURGIA", "NECROPSIA",
    "LINHAA", "LINHAB", "LINHAC", "LINHAD", "LINHAII", "CAUSABAS", "CB_PRE", "COMUNSVOIM",
    "CAUSABAS_O", "CAUSAMAT", "NUDIASOBCO", "NUDIASINF", "ALTCAUSA", "ESCFALAGR1",
    "res_SIGLA_UF", "res_REGIAO", "res_AMAZONIA", "res_FRONTEIRA", "res_CAPITAL",
    "ocor_SIGLA_UF", "ocor_CODIGO_UF", "ocor_REGIAO", "ocor_AMAZONIA", "ocor_FRONTEIRA",
    "ocor_CAPITAL", "causabas_categoria", "causabas_subcategoria", "label_cid",
)

# The registry spec: the 29 attributes in mask order, block by block.
REGISTRY = TableSpec(
    label="label_cid",
    classes=("C53", "C54", "C55"),
    age="idade_obito_anos",
    numeric=("idade_obito_anos", "ano_obito", "ano_nascimento"),
    flags=("res_AMAZONIA", "res_FRONTEIRA", "res_CAPITAL", "ocor_AMAZONIA", "ocor_FRONTEIRA", "ocor_CAPITAL"),
    onehot=(
        "mes_obito", "mes_nascimento", "RACACOR", "ESTCIV", "ESC", "LOCOCOR", "ASSISTMED",
        "EXAME", "CIRURGIA", "NECROPSIA", "res_SIGLA_UF", "res_REGIAO", "ocor_SIGLA_UF",
        "ocor_REGIAO", "OCUP_GRUPO",
    ),
    frequency=("NATURAL", "CODMUNNATU", "CODMUNRES", "CODMUNOCOR", "CODESTAB"),
    dates={"DTOBITO": ("ano_obito", "mes_obito"), "DTNASC": ("ano_nascimento", "mes_nascimento")},
    codes={"OCUP": "OCUP_GRUPO"},
    months=("mes_obito", "mes_nascimento"),
    required=("DTOBITO", "idade_obito_anos", "label_cid"),
    clean_required=("idade_obito_anos", "label_cid"),
)


def spec_from_roles(roles: DataFrame, base: TableSpec = REGISTRY) -> TableSpec:
    """Check a column-role table against ``base`` and return the spec.

    The role table is metadata with one row per column, so it is collected.
    Attribute order stays that of ``base``; roles must agree with it.
    """
    rows = roles.select("column_name", "role", "derived_from", "required").collect()
    role = {r["column_name"]: r["role"] for r in rows}
    expected = {a: "numeric" for a in base.numeric}
    expected.update({a: "flag" for a in base.flags})
    expected.update({a: "frequency" for a in base.frequency})
    for a in base.onehot:
        expected[a] = "categorical_month" if a in base.months else "categorical"
    wrong = [a for a, r in expected.items() if a in role and role[a] != r]
    if wrong:
        raise ValueError(f"column roles disagree with the spec for: {', '.join(wrong)}")
    required = tuple(r["column_name"] for r in rows if r["required"])
    return replace(base, required=required or base.required)


def kept_columns(roles: DataFrame, columns: list[str], keep_roles: tuple[str, ...]) -> list[str]:
    """Columns of ``columns`` (in that order) whose role is one of ``keep_roles``."""
    rows = roles.select("column_name", "role").collect()
    keep = {r["column_name"] for r in rows if r["role"] in keep_roles}
    return [c for c in columns if c in keep]
