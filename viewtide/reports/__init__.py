"""DataFrame transformations that build reports for dashboards, analysts and operators."""
