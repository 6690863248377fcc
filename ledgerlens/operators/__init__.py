"""Building blocks: ledger, market, as-of lookups, cost basis, money and pivots."""
