"""Plans: reports and zone-to-zone jobs composed from sources and operators."""
