"""DataFrame-in, DataFrame-out operators. Series operators take ``keys`` so one
call handles one series or a whole fleet."""
