"""Reading and writing stored tables and files."""

from matchscope.sources.tables import (
    SchemaDriftError,
    read_csv,
    read_delivery,
    read_table,
    write_csv,
    write_table,
)
