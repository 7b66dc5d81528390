"""Named jobs over a folder of the project tables, one function per job."""
