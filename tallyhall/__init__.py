"""Back-office reporting on Spark for a rental agency, a consulting firm and a college library."""
