"""Writers: table snapshots, raw JSON-lines landing and the relational serving database."""
