"""Jobs as functions of (spark, folder): each reads the project's tables from ``folder`` and
returns the result DataFrame. Jobs that write a store work in a fresh folder under the session's
checkpoint root and return what they wrote, read back."""
