"""DataFrame operators: domains, permutations, lookups, stored maps and table masking."""
