"""Fixed registry codes and their display labels in the warehouse."""

UNKNOWN_KEY = -1
INVALID_DATE_KEY = -2
UNKNOWN_CODE = "-1"
UNKNOWN_STATE = "NI"
UNKNOWN_LABEL = "NÃO INFORMADO"
INVALID_DATE_LABEL = "DATA INVÁLIDA"
NO_METRO_REGION = "NÃO PERTENCE"

HEAD_OFFICE = 1
BRANCH = 2

# Registration statuses of an establishment.
VOID = 1
ACTIVE = 2
SUSPENDED = 3
UNFIT = 4
CLOSED = 8
STATUS_LABELS = {
    VOID: "NULA",
    ACTIVE: "ATIVA",
    SUSPENDED: "SUSPENSA",
    UNFIT: "INAPTA",
    CLOSED: "BAIXADA",
}

# Size classes of a company.
MICRO = 1
SIZE_LABELS = {0: "N/A", MICRO: "MICRO", 3: "PEQUENA", 5: "DEMAIS"}

# Code width of each lookup table shipped with every extract.
CODE_WIDTHS = {
    "cnaes": 7,
    "municipios": 4,
    "naturezas": 4,
    "motivos": 2,
    "paises": 3,
    "qualificacoes": 2,
}
