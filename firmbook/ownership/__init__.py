"""Company ownership analysis: partners, holdings, economic groups and circular ownership."""
