"""Table operators composed by the plans: layout, rules, contracts, keys, versions, graphs, sketches."""
