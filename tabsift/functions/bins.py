"""Equal-width binning. Arguments and return values are SQL expression strings."""


def bin_sql(value: str, low: str, high: str, bins: str) -> str:
    """Return SQL for the zero-based bin index of a value in [``low``, ``high``]; other values yield null.

    The last bin includes ``high``, and a zero-width range has only bin 0.
    """
    position = f"({value} - {low}) * {bins} / IF({high} > {low}, {high} - {low}, 1)"
    return f"IF({value} >= {low} AND {value} <= {high}, INT(least({position}, {bins} - 1)), NULL)"


def bin_edge_sql(bin_index: str, low: str, high: str, bins: str) -> str:
    """Return SQL for the lower edge of bin ``bin_index``, which is also the upper edge of the previous bin."""
    return f"{low} + ({bin_index}) * ({high} - {low}) / {bins}"
