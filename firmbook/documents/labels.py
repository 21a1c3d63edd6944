"""Mappings from registry codes to the human-readable labels used in documents."""

from collections.abc import Mapping

from firmbook.functions.cases import decode
from firmbook.functions.text import squeeze

# Registration status codes.
STATUS_LABELS = {
    "01": "Nula",
    "02": "Ativa",
    "03": "Suspensa",
    "04": "Inapta",
    "08": "Baixada",
}

# Headquarters or branch.
ESTABLISHMENT_TYPE_LABELS = {"1": "Matriz", "2": "Filial"}

# Company size codes.
COMPANY_SIZE_LABELS = {
    "00": "Não informado",
    "01": "Microempresa (ME)",
    "03": "Empresa de Pequeno Porte (EPP)",
    "05": "Demais",
}

# Partner type codes.
PARTNER_TYPE_LABELS = {"1": "Pessoa Jurídica", "2": "Pessoa Física", "3": "Estrangeiro"}

# Partner age codes.
AGE_RANGE_LABELS = {
    "0": "Não se aplica",
    "1": "0 a 12 anos",
    "2": "13 a 20 anos",
    "3": "21 a 30 anos",
    "4": "31 a 40 anos",
    "5": "41 a 50 anos",
    "6": "51 a 60 anos",
    "7": "61 a 70 anos",
    "8": "71 a 80 anos",
    "9": "Mais de 80 anos",
}


def code_to_label(
    code: str, labels: Mapping[str, str], lookup_expr: str | None = None
) -> str:
    """Return SQL that maps a code to its label, falling back to the whitespace-normalized code."""
    return f"coalesce({decode(lookup_expr or code, labels)}, {squeeze(code)})"
