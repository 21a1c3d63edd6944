"""Mappings from registry codes to the categories used by the analytic models."""

# Company size codes.
SIZE_CLASSES = {
    "00": "NAO_INFORMADO",
    "01": "MICRO_EMPRESA",
    "03": "PEQUENA_EMPRESA",
    "05": "DEMAIS_EMPRESAS",
}

# Headquarters or branch.
ESTABLISHMENT_TYPES = {"1": "MATRIZ", "2": "FILIAL"}

# Registration status codes.
STATUS_CLASSES = {
    "01": "NULA",
    "02": "ATIVA",
    "03": "SUSPENSA",
    "04": "INAPTA",
    "08": "BAIXADA",
}

# Partner type codes.
PARTNER_CLASSES = {"1": "PESSOA_JURIDICA", "2": "PESSOA_FISICA", "3": "ESTRANGEIRO"}

# Partner age codes.
AGE_CLASSES = {
    "0": "NAO_SE_APLICA",
    "1": "0_12_ANOS",
    "2": "13_20_ANOS",
    "3": "21_30_ANOS",
    "4": "31_40_ANOS",
    "5": "41_50_ANOS",
    "6": "51_60_ANOS",
    "7": "61_70_ANOS",
    "8": "71_80_ANOS",
    "9": "MAIS_80_ANOS",
}

# Inclusive range of five-digit activity classes for each economic sector.
SECTOR_RANGES = {
    "AGRICULTURA": (1115, 3220),
    "EXTRACAO_MINERAL": (5002, 9900),
    "INDUSTRIA": (10112, 33999),
    "ENERGIA": (35111, 35999),
    "AGUA_ESGOTO": (36001, 39000),
    "CONSTRUCAO": (41107, 43999),
    "COMERCIO": (45111, 47997),
    "TRANSPORTE": (49116, 53202),
    "HOSPEDAGEM_ALIMENTACAO": (55108, 56202),
    "INFORMACAO_COMUNICACAO": (58115, 63919),
    "FINANCEIRO": (64110, 66303),
    "IMOBILIARIO": (68101, 68220),
    "PROFISSIONAL_TECNICO": (69112, 75000),
    "ADMINISTRATIVO": (77110, 82999),
    "PUBLICO": (84110, 84302),
    "EDUCACAO": (85112, 85996),
    "SAUDE": (86101, 88000),
    "CULTURA_LAZER": (90015, 93299),
    "OUTROS_SERVICOS": (94110, 96099),
    "DOMESTICO": (97001, 97700),
    "ORGANISMOS_INTERNACIONAIS": (99001, 99999),
}

# Keywords in an activity's description that classify it as technology.
TECH_KEYWORDS = (
    "software",
    "tecnologia",
    "informática",
    "programação",
    "desenvolvimento",
    "dados",
    "digital",
    "internet",
)

# The states of each region, keyed by the first two digits of a municipality code.
STATES_BY_REGION = {
    "NORTE": {
        "11": "RO",
        "12": "AC",
        "13": "AM",
        "14": "RR",
        "15": "PA",
        "16": "AP",
        "17": "TO",
    },
    "NORDESTE": {
        "21": "MA",
        "22": "PI",
        "23": "CE",
        "24": "RN",
        "25": "PB",
        "26": "PE",
        "27": "AL",
        "28": "SE",
        "29": "BA",
    },
    "SUDESTE": {"31": "MG", "32": "ES", "33": "RJ", "35": "SP"},
    "SUL": {"41": "PR", "42": "SC", "43": "RS"},
    "CENTRO_OESTE": {"50": "MS", "51": "MT", "52": "GO", "53": "DF"},
}

# The municipality code of each state's capital.
STATE_CAPITALS = {
    "RO": "1100205",
    "AC": "1200401",
    "AM": "1302603",
    "RR": "1400100",
    "PA": "1501402",
    "AP": "1600303",
    "TO": "1721000",
    "MA": "2111300",
    "PI": "2211001",
    "CE": "2304400",
    "RN": "2408102",
    "PB": "2507507",
    "PE": "2611606",
    "AL": "2704302",
    "SE": "2800308",
    "BA": "2927408",
    "MG": "3106200",
    "ES": "3205309",
    "RJ": "3304557",
    "SP": "3550308",
    "PR": "4106902",
    "SC": "4205407",
    "RS": "4314902",
    "MS": "5002704",
    "MT": "5103403",
    "GO": "5208707",
    "DF": "5300108",
}
