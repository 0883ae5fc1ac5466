"""Default run parameters of the shop's jobs."""

# The data's "now" on the shop's wall clock, and the same instant as epoch seconds (UTC).
AS_OF = "2025-12-01 00:00:00"
AS_OF_EPOCH = 1764547200

PLATFORM = "storefront"
LOOKBACK_DAYS = 7

# Web destination id and offline dataset id the replays post to.
WEB_DESTINATION = "123456"
OFFLINE_DATASET = "654321"

BATCH_SIZE = 400
