"""DataFrame transformations: payment acceptance rules, and skew-tolerant building blocks for hot keys."""
