"""Jobs: reports, response flattening, extraction, loads, checks, storage round trips and chains."""
