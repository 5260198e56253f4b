{topk}
