"""Table operators: reads, bulk mutations, log replay and keyed scans."""
