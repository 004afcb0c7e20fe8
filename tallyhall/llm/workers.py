"""Make this library importable by Python workers, even if it is not installed on the executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhall.sources import files
from tallyhall.sources.scratch import get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_CODE_DIR_NAME = "tallyhall-code"


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    # If running from an archive, the library was submitted with --py-files and executors have it.
    if not _PACKAGE_DIR.is_dir() or any(
        _CODE_DIR_NAME in added_file for added_file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(_PACKAGE_DIR.parent)),
                module_path.read_bytes(),
            )
    temp_dir = files.make_temporary_folder(
        spark, files.join(get_checkpoint_dir(spark), _CODE_DIR_NAME)
    )
    zip_path = files.join(
        temp_dir, f"{_CODE_DIR_NAME}-{files.generate_unique_name()}.zip"
    )
    files.write_bytes_atomic(spark, zip_path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
