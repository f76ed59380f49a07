"""DataFrame-to-DataFrame operators: profiles, terms, versions, quantiles and more."""
