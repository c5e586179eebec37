"""Code lists and inline decodes used by the models and dashboards."""

from __future__ import annotations

# The 50 state codes plus DC: the geography of the by-state marts and cards.
STATES_51 = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC",
)

# STATES_51 plus US, the office state of presidential candidates.
STATES_52 = STATES_51 + ("US",)

# Candidate office codes and their labels in the candidate totals mart.
OFFICE_LABELS = {"H": "House", "S": "Senate", "P": "President"}

# Incumbent / challenger / open seat.
CAND_ICI_LABELS = {"I": "Incumbent", "C": "Challenger", "O": "Open"}

# Committee designation labels, spelled as the dashboards show them
# ("Fundrasier" included).
CMTE_DSGN_LABELS = {
    "A": "Authorized by Candidate",
    "B": "Lobbyist/Registrant PAC",
    "D": "Leadership PAC",
    "J": "Joint Fundrasier",
    "P": "Principal Campaign Committee of Candidate",
    "U": "Unauthorized",
}

# Interest-group organization types.
ORG_TP_LABELS = {
    "C": "Corporation",
    "L": "Membership Organization",
    "T": "Trade Association",
    "V": "Cooperative",
    "W": "Corporation Without Capital Stock",
}

# Amendment indicator.
AMNDT_IND_LABELS = {"N": "New", "A": "Amendment", "T": "Termination"}

# Transaction types about a candidate: independent expenditures and
# communication costs supporting (24E, 24F) or opposing (24A, 24N) them.
SUPPORT_CODES = ("24E", "24F")
OPPOSE_CODES = ("24A", "24N")

# Codebook names in the combined codebooks table, with the key and label
# column names the staging models use for each.
CODEBOOK_COLUMNS = {
    "parties": ("party_code", "party"),
    "committee_types": ("cmte_tp_code", "committee_type"),
    "report_types": ("rpt_tp_code", "report_type"),
    "transaction_types": ("tran_tp_code", "transaction_type"),
}
