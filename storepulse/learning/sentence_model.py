"""An encoder that runs a pretrained ONNX sentence embedding model on Spark executors.

The model is not bundled with this package. Executors need ``onnxruntime`` and ``tokenizers`` installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_empty
from storepulse.operators.documents import Encoder
from storepulse.operators.kernels import to_list_array, normalize_rows
from storepulse.sources.schemas import VECTOR

_INFERENCE_BATCH_SIZE = 64


def load_sentence_encoder(
    spark: SparkSession, model_folder: str, max_tokens: int = 256
) -> Encoder:
    """An encoder for the ``model.onnx`` and ``tokenizer.json`` in ``model_folder``, which is sent to the executors.

    A text's vector is the mean of its token vectors, scaled to length 1. A text longer than ``max_tokens`` goes
    through the model in several passages, so none of it is cut off.
    """
    spark.sparkContext.addFile(model_folder, recursive=True)
    folder_name = model_folder.rstrip("/").rsplit("/", 1)[-1]

    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime
        from tokenizers import Tokenizer

        local_folder = SparkFiles.get(folder_name)
        tokenizer = Tokenizer.from_file(f"{local_folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            f"{local_folder}/model.onnx", options, ["CPUExecutionProvider"]
        )

        def sum_token_embeddings(chunks: list[list[int]]) -> np.ndarray:
            padded_length = max(1, *map(len, chunks))
            input_ids = np.array(
                [tokens + [0] * (padded_length - len(tokens)) for tokens in chunks],
                np.int64,
            )
            mask = (
                np.arange(padded_length) < [[len(tokens)] for tokens in chunks]
            ).astype(np.int64)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(input_ids),
            }
            hidden_states = model.run(
                None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
            )[0]
            return np.einsum("ptd,pt->pd", hidden_states, mask)

        for texts in batches:
            chunk_offsets, chunks = [], []
            for encoding in tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            ):
                chunk_offsets.append(len(chunks))
                encoding.truncate(max_content_tokens)
                chunks += [
                    tokenizer.post_process(chunk).ids
                    for chunk in (encoding, *encoding.overflowing)
                ]
            batch_starts = range(0, len(chunks), _INFERENCE_BATCH_SIZE)
            chunk_sums = np.concatenate(
                [
                    sum_token_embeddings(chunks[start : start + _INFERENCE_BATCH_SIZE])
                    for start in batch_starts
                ]
            )
            yield to_list_array(
                normalize_rows(np.add.reduceat(chunk_sums, chunk_offsets)).astype(
                    np.float32
                )
            )

    def encode(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "embedding", F.arrow_udf(embed, VECTOR)(null_to_empty(column))
        )

    return encode
