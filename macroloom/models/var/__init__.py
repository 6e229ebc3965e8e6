"""Vector autoregression (VAR) models, fitted per panel or pooled across panels.

`data` builds the input, `estimation` fits one model row per panel, and `reports` and
`dynamics` derive tables from those rows. Formulas follow Lütkepohl, *New Introduction to Multiple
Time Series Analysis* (2005), chapters 2 to 4.
"""
