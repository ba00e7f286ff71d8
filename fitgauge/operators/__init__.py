"""DataFrame-to-DataFrame operators.

The metrics accept any scored DataFrame, regardless of its source. With ``by`` they evaluate many
models, segments or days in one pass; a null key forms its own group. Rows with a null, NaN or
infinite label, prediction or score are excluded. Undefined metrics return null instead of raising.
"""
