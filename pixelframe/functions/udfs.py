"""Turns NumPy kernels into Arrow UDFs over an image column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from pixelframe.functions.stacks import iter_image_slices


class ImageFunction:
    """A function from an image column to a column, given by a kernel on stacks or on slices."""

    def __init__(
        self, kernel: Callable[..., pa.Array], return_type: DataType, takes_stacks: bool
    ) -> None:
        self.kernel = kernel
        self.return_type = return_type
        self.takes_stacks = takes_stacks
        self.__name__ = kernel.__name__
        self.__doc__ = kernel.__doc__

    def __call__(self, image: Column | str) -> Column:
        return self.udf()(image)

    def udf(self) -> Callable[[Column | str], Column]:
        """A new UDF. One that has been used stays tied to its session, so none is kept."""
        kernel = self.kernel
        takes_stacks = self.takes_stacks
        # Arrow cannot cast null vectors, so results get the exact type before nulls are filled in.
        large = SparkSession.active().conf.get(
            "spark.sql.execution.arrow.useLargeVarTypes"
        )
        result_type = to_arrow_type(
            self.return_type, prefers_large_types=large.lower() == "true"
        )

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for images in batches:
                for part in iter_image_slices(images):
                    yield (
                        part.apply(kernel, result_type)
                        if takes_stacks
                        else kernel(part)
                    )

        run.__name__ = self.__name__
        return F.arrow_udf(run, self.return_type)


def stack_udf(return_type: DataType) -> Callable[[Callable], ImageFunction]:
    """Decorate a kernel that gives one value per image of a stack. Other rows get null."""
    return partial(ImageFunction, return_type=return_type, takes_stacks=True)


def slice_udf(return_type: DataType) -> Callable[[Callable], ImageFunction]:
    """Decorate a kernel that gives one value per row of a slice, and so sees unreadable rows."""
    return partial(ImageFunction, return_type=return_type, takes_stacks=False)


def fuse_image_functions(image: Column | str, /, **functions: ImageFunction) -> Column:
    """A struct of several ``stack_udf`` functions of one image, which is read only once."""
    if not all(function.takes_stacks for function in functions.values()):
        raise TypeError("only functions of stacks can be computed together")
    kernels = {name: function.kernel for name, function in functions.items()}
    fields = [
        StructField(name, function.return_type) for name, function in functions.items()
    ]

    @stack_udf(StructType(fields))
    def derived(stack: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [run(stack) for run in kernels.values()], list(kernels)
        )

    return derived(image)
