"""Writers for JSON Lines shards and incrementally committed tables."""
