"""Configuration constants for the reward program."""

TRACKED_PROGRAM = "TrackedPerpProgram7xQ4mV9sKd2Hn5"

# Instruction types keyed by base58 payload prefix. The payload is never decoded.
PREFIX_LENGTH = 5
KEEPER_PREFIXES = {
    "HRDyP": "ConsumeEvents",
    "BNuyR": "CachePrices",
    "CruFm": "CacheRootBanks",
    "QioWX": "CachePerpMarkets",
    "SCnns": "UpdateFunding",
    "Y8jvF": "UpdateRootBank",
}
TRADING_PREFIXES = {
    "5QCjN": "CancelAllPerpOrders",
    "BcYfW": "PlacePerpOrder",
}
KNOWN_PREFIXES = KEEPER_PREFIXES | TRADING_PREFIXES

# Reward classes: one for ConsumeEvents and one for all other keeper instruction types.
CONSUME_CLASS = "ConsumeEvents"
OTHER_CLASS = "OtherEvents"

# Network fee per transaction, in SOL.
TRANSACTION_FEE = 0.000005

# Decimal places of the reward token. Payouts are made in whole base units.
TOKEN_DECIMALS = 6

# Instructions are fetched and stored in windows of this length.
WINDOW_SECONDS = 600

# A listed window file below this size is treated as an empty-window marker.
MARKER_BYTES = 1_000

# Compression codec for large tables. They are mostly base58 text, which Snappy compresses poorly.
COMPRESSION = "zstd"
