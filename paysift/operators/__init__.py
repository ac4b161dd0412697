"""DataFrame transformations, from cleaning to the analyst queue and its reports."""
