"""DataFrame transformations: generic operators, plus the site's page queries and table updates."""
