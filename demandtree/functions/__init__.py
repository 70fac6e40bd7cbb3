"""Column-level building blocks: date parsing, series ids, keyed noise, formats."""
