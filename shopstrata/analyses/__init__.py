"""Ad hoc analyses built on the same facts and dimensions as the daily reports."""
