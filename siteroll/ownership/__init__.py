"""Company ownership analysis: identity resolution, economic groups, holdings and cycles."""
